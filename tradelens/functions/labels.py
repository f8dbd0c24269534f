"""Category bands, period labels and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Concentration bands of the Herfindahl-Hirschman index (upper bounds, exclusive).
HHI_LOW = "Low concentration (competitive)"
HHI_MODERATE = "Moderate concentration"
HHI_HIGH = "High concentration"


def hhi_band(hhi: Column) -> Column:
    """Band of an HHI, compared after rounding to 6 places."""
    r = F.round(hhi, 6)
    return F.when(r < 1500, F.lit(HHI_LOW)).when(r < 2500, F.lit(HHI_MODERATE)).otherwise(F.lit(HHI_HIGH))


def dependency_band(dependency: Column) -> Column:
    """``high`` above 70, ``moderate`` above 50, else ``low``."""
    return (
        F.when(dependency > 70, F.lit("high"))
        .when(dependency > 50, F.lit("moderate"))
        .otherwise(F.lit("low"))
    )


def coverage_band(coverage: Column) -> Column:
    """``covered`` from 100, ``partial`` from 50, else ``low``."""
    return (
        F.when(coverage >= 100, F.lit("covered"))
        .when(coverage >= 50, F.lit("partial"))
        .otherwise(F.lit("low"))
    )


def coverage_status(coverage: Column) -> Column:
    """``SURPLUS`` above 100, else ``DEFICIT``; exactly 100 is a deficit."""
    return F.when(coverage > 100, F.lit("SURPLUS")).otherwise(F.lit("DEFICIT"))


def net_position(imports: Column, exports: Column) -> Column:
    """``Exporter`` if exports exceed imports, else ``Importer``."""
    return F.when(exports > imports, F.lit("Exporter")).otherwise(F.lit("Importer"))


def growth_quadrant(import_rate: Column, export_rate: Column) -> Column:
    """Quadrant of a pair of growth rates by strict signs; a zero is ``on_axis``."""
    return (
        F.when((import_rate > 0) & (export_rate > 0), F.lit("both_growing"))
        .when((import_rate < 0) & (export_rate < 0), F.lit("both_shrinking"))
        .when((import_rate > 0) & (export_rate < 0), F.lit("imports_up_exports_down"))
        .when((export_rate > 0) & (import_rate < 0), F.lit("exports_up_imports_down"))
        .otherwise(F.lit("on_axis"))
    )


def period_label(previous_year: Column, year: Column) -> Column:
    """``2021-2022`` for a pair of years."""
    return F.concat_ws("-", previous_year.cast("string"), year.cast("string"))


def short_label(label: Column, width: int, fallback: Column | None = None) -> Column:
    """First ``width`` characters of a label, or a fallback when it is NULL."""
    cut = F.substring(label, 1, width)
    return F.coalesce(cut, fallback if fallback is not None else F.lit("N/A"))


def fixed_text(value: Column, decimals: int) -> Column:
    """A double as text with ``decimals`` places and no thousands separators.

    Rounds the exact binary value to nearest, ties to even; a negative
    number that rounds to zero keeps its minus.
    """
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", value.cast("double"), F.lit(pattern))


def grouped_text(value: Column) -> Column:
    """A number rounded to a whole one (halves to even) as text with commas between groups of three digits."""
    return F.call_function("format_number", value.cast("double"), F.lit("#,##0"))


def format_metric(value: Column, style: str) -> Column:
    """Display text for an indicator.

    Styles: ``billions`` (``$2.78 Billion`` from thousands), ``short_billions``
    (``$2.78B``), ``percent`` (``29.7%``), ``signed_percent`` (``+5.3%``),
    ``number`` (``1589``) and ``multiple`` (``3.4x``). NULL stays NULL.
    """
    v = value.cast("double")
    if style == "billions":
        return F.concat(F.lit("$"), fixed_text(v / F.lit(1e6), 2), F.lit(" Billion"))
    if style == "short_billions":
        return F.concat(F.lit("$"), fixed_text(v / F.lit(1e6), 2), F.lit("B"))
    if style == "signed_percent":
        return F.concat(F.when(v >= 0, F.lit("+")).otherwise(F.lit("")), fixed_text(v, 1), F.lit("%"))
    if style == "percent":
        return F.concat(fixed_text(v, 1), F.lit("%"))
    if style == "number":
        return fixed_text(v, 0)
    if style == "multiple":
        return F.concat(fixed_text(v, 1), F.lit("x"))
    raise ValueError(f"unknown style {style!r}")
