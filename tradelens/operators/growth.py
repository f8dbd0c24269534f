"""Growth indicators: smoothed growth, compound annual growth and quadrants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.labels import growth_quadrant, period_label
from tradelens.functions.ratios import cagr, clamp, growth_pct
from tradelens.functions.values import SUM_TYPE, as_amount
from tradelens.operators.balance import SECTOR_KEY, yearly_summary
from tradelens.operators.panel import FIRST_YEAR, LAST_YEAR, PAIR


def _year_sum(col: str, year: int):
    return as_amount(F.sum(F.when(F.col("year") == year, F.col(col))))


def _endpoints(panel: DataFrame, key: list[str], y0: int, y1: int) -> DataFrame:
    return panel.groupBy(*key).agg(
        _year_sum("imports", y0).alias("m0"),
        _year_sum("imports", y1).alias("m1"),
        _year_sum("exports", y0).alias("x0"),
        _year_sum("exports", y1).alias("x1"),
    )


def product_growth(panel: DataFrame, y0: int = FIRST_YEAR, y1: int = LAST_YEAR) -> DataFrame:
    """Smoothed growth of imports and exports per chapter from ``y0`` to ``y1``."""
    e = _endpoints(panel, PAIR + ["chapter"], y0, y1)
    return e.select(
        *PAIR, "chapter",
        growth_pct(F.col("m0"), F.col("m1")).alias("import_growth"),
        growth_pct(F.col("x0"), F.col("x1")).alias("export_growth"),
    )


def with_product_growth(panel: DataFrame, y0: int = FIRST_YEAR, y1: int = LAST_YEAR) -> DataFrame:
    """Panel rows with their chapter's ``import_growth`` and ``export_growth``.

    The same values as ``product_growth``, attached by a window over each
    pair's chapter (a partition holds one row per year) instead of a join
    of the panel with its own aggregate.
    """
    w = Window.partitionBy(*PAIR, "chapter")
    rest = [c for c in panel.columns if c not in (*PAIR, "chapter")]
    ends = {
        name: as_amount(F.sum(F.when(F.col("year") == year, F.col(col))).over(w))
        for name, col, year in (("m0", "imports", y0), ("m1", "imports", y1), ("x0", "exports", y0), ("x1", "exports", y1))
    }
    return panel.select(
        *PAIR, "chapter", *rest,
        growth_pct(ends["m0"], ends["m1"]).alias("import_growth"),
        growth_pct(ends["x0"], ends["x1"]).alias("export_growth"),
    )


def total_cagr(panel: DataFrame, y0: int = FIRST_YEAR, y1: int = LAST_YEAR) -> DataFrame:
    """Compound annual growth of each pair's total imports and exports."""
    n = y1 - y0
    e = _endpoints(panel, PAIR, y0, y1)
    return e.select(
        *PAIR,
        cagr(F.col("m0"), F.col("m1"), n).alias("import_cagr"),
        cagr(F.col("x0"), F.col("x1"), n).alias("export_cagr"),
    )


def balance_outlook(panel: DataFrame, horizon: int = 2030, y0: int = FIRST_YEAR, y1: int = LAST_YEAR) -> DataFrame:
    """Imports and exports projected to ``horizon`` at current growth, and the years until they balance.

    ``years_to_balance`` counts from ``y1``. It is 0 for balanced trade and
    null if the gap never closes.
    """
    e = _endpoints(panel, PAIR, y0, y1).select(
        *PAIR, F.col("m1").alias("imports"), F.col("x1").alias("exports"),
        cagr(F.col("m0"), F.col("m1"), y1 - y0).alias("import_cagr"), cagr(F.col("x0"), F.col("x1"), y1 - y0).alias("export_cagr"))
    growth = {side: 1 + F.col(f"{side}_cagr") / 100 for side in ("import", "export")}
    closing = F.abs(F.col("export_cagr") - F.col("import_cagr")) > 1e-9
    years = F.when(closing & (F.col("imports") > 0) & (F.col("exports") > 0), F.log(
        F.col("imports").cast("double") / F.col("exports").cast("double")) / F.log(growth["export"] / growth["import"]))
    return e.select(
        "*", *((F.col(f"{side}s").cast("double") * F.pow(growth[side], F.lit(horizon - y1))).alias(f"projected_{side}s")
               for side in growth),
        F.when(F.col("imports") == F.col("exports"), 0.0).when(years >= 0, years).alias("years_to_balance"))


def sector_cagr(panel: DataFrame, y0: int = FIRST_YEAR, y1: int = LAST_YEAR) -> DataFrame:
    """Compound annual growth per macro-sector, with last-year figures.

    Sums come first, growth second: a sector's CAGR is the growth of its
    summed imports (exports), not an average of chapter growth rates.
    """
    n = y1 - y0
    e = _endpoints(panel, SECTOR_KEY, y0, y1)
    return e.select(
        *SECTOR_KEY,
        cagr(F.col("m0"), F.col("m1"), n).alias("import_cagr"),
        cagr(F.col("x0"), F.col("x1"), n).alias("export_cagr"),
        F.col("m1").alias("imports_y1"),
        F.col("x1").alias("exports_y1"),
        (F.col("x1") - F.col("m1")).cast(SUM_TYPE).alias("balance_y1"),
    )


def competitiveness_matrix(panel: DataFrame, y0: int = FIRST_YEAR, y1: int = LAST_YEAR) -> DataFrame:
    """Sector growth with a growth quadrant and a bubble weight.

    ``weight`` is ``abs(balance_y1) / 1000`` held within 50 to 3000.
    """
    s = sector_cagr(panel, y0, y1)
    return s.withColumn("quadrant", growth_quadrant(F.col("import_cagr"), F.col("export_cagr"))).withColumn(
        "weight", clamp(F.abs(F.col("balance_y1")).cast("double") / 1000.0, 50.0, 3000.0)
    )


def yoy_growth(panel: DataFrame) -> DataFrame:
    """Smoothed year-on-year growth of total imports and exports.

    ``gap_widening`` is how much faster imports grew than exports. The
    first year of the panel has no previous year and gives no row.
    """
    y = yearly_summary(panel)
    w = Window.partitionBy(*PAIR).orderBy("year")
    y = y.withColumn("prev_year", F.lag("year").over(w)).withColumn("prev_m", F.lag("imports").over(w)).withColumn(
        "prev_x", F.lag("exports").over(w)
    )
    y = y.filter(F.col("prev_year").isNotNull())
    ig = growth_pct(F.col("prev_m"), F.col("imports"))
    eg = growth_pct(F.col("prev_x"), F.col("exports"))
    return y.select(
        *PAIR,
        period_label(F.col("prev_year"), F.col("year")).alias("period"),
        "year",
        ig.alias("import_growth"),
        eg.alias("export_growth"),
        (ig - eg).alias("gap_widening"),
    )
