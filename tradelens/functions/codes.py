"""Column expressions for product, country and direction codes.

Statistics offices submit Harmonized System codes in many shapes: with a
leading apostrophe (spreadsheet text marker), padded with spaces, one-digit
chapters without their zero, or six-digit headings ending in ``00``. These
expressions bring them to one form without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Apostrophes and white space that never belong to a code.
_CODE_NOISE = "' \t\n\v\f\r"


def strip_code(raw: Column) -> Column:
    """Remove every apostrophe and every white-space character.

    Most code expressions start from this one, so it runs several times per
    row; ``translate`` takes a fraction of a regular expression's time.
    """
    return F.translate(raw, _CODE_NOISE, "")


def normalize_code(raw: Column) -> Column:
    """Normalised product code.

    Apostrophes and white space are removed, a lone digit is left-padded
    with ``0`` and a six-digit code ending in ``00`` is cut to its
    four-digit heading (``070200`` is ``0702``). Other text is returned
    stripped but otherwise unchanged, so callers can tell it is invalid.
    """
    s = strip_code(raw)
    return (
        F.when(s.rlike(r"^[0-9]$"), F.concat(F.lit("0"), s))
        .when(s.rlike(r"^[0-9]{4}00$"), F.substring(s, 1, 4))
        .otherwise(s)
    )


def is_total_code(raw: Column) -> Column:
    """True for the ``TOTAL`` marker row, whatever its case or apostrophes."""
    return F.coalesce(F.upper(strip_code(raw)) == F.lit("TOTAL"), F.lit(False))


def is_valid_code(code: Column) -> Column:
    """True if a normalised code is a chapter (2 digits) or heading (4 digits)."""
    return F.coalesce(code.rlike(r"^([0-9]{2}|[0-9]{4})$"), F.lit(False))


def hs_chapter(code: Column) -> Column:
    """Two-digit chapter of a normalised code.

    The code is left-padded to two characters and cut to its first two
    (``lpad`` truncates), so ``7`` is ``07`` and ``8471`` is ``84``. NULL when
    the code is empty or holds anything but digits.
    """
    return F.when(code.rlike(r"^[0-9]+$"), F.lpad(code, 2, "0"))


def clean_file_code(raw: Column) -> Column:
    """Code cell of a downloaded report: apostrophes and outer spaces removed."""
    return F.trim(F.regexp_replace(raw, "'", ""))


def normalize_country(raw: Column) -> Column:
    """Country code trimmed and in upper case."""
    return F.upper(F.trim(raw))


# Accepted spellings of the trade direction, compared after trim and upper case.
IMPORT_SPELLINGS = ("M", "IMPORT", "IMPORTS")
EXPORT_SPELLINGS = ("X", "EXPORT", "EXPORTS")


def normalize_flow(raw: Column) -> Column:
    """``M`` for imports, ``X`` for exports, NULL for anything else."""
    s = F.upper(F.trim(raw))
    return F.when(s.isin(*IMPORT_SPELLINGS), F.lit("M")).when(
        s.isin(*EXPORT_SPELLINGS), F.lit("X")
    )
