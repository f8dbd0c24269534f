"""Ratios, growth rates and scaling used by the trade indicators.

Three division policies coexist, as in the original study:

* *smoothed* ratios add 1 (one thousand dollars) to the denominator, so a
  product with no imports still gets a finite coverage;
* *plain* ratios divide as is and give NULL for a zero denominator;
* *guarded* ratios give 0 when a denominator is not positive.

All arithmetic is double precision on exact decimal sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: Column) -> Column:
    return c.cast("double")


def smoothed_pct(num: Column, den: Column) -> Column:
    """``num / (den + 1) * 100``, NULL when ``den`` is -1."""
    return F.try_divide(_d(num), _d(den) + F.lit(1.0)) * F.lit(100.0)


def plain_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is 0."""
    return F.try_divide(_d(num), _d(den))


def plain_pct(num: Column, den: Column) -> Column:
    """``num / den * 100``, NULL when ``den`` is 0."""
    return plain_ratio(num, den) * F.lit(100.0)


def growth_pct(old: Column, new: Column) -> Column:
    """Smoothed growth ``(new - old) / (old + 1) * 100``, NULL when ``old`` is -1."""
    return F.try_divide(_d(new - old), _d(old) + F.lit(1.0)) * F.lit(100.0)


def cagr(start: Column, end: Column, periods: int) -> Column:
    """Compound annual growth ``((end / start) ^ (1 / n) - 1) * 100``.

    0 when either end is not positive; ``periods`` counts intervals.
    """
    rate = (F.pow(_d(end) / _d(start), F.lit(1.0) / F.lit(float(periods))) - F.lit(1.0)) * F.lit(100.0)
    return F.when((start > 0) & (end > 0), rate).otherwise(F.lit(0.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Hold a value inside ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


# Divisors from thousands of dollars.
_UNITS = {"thousands": 1.0, "millions": 1e3, "billions": 1e6}


def scale_amount(value: Column, unit: str, absolute: bool = False) -> Column:
    """Amount in thousands expressed in ``millions`` or ``billions``."""
    scaled = _d(value) / F.lit(_UNITS[unit])
    return F.abs(scaled) if absolute else scaled


def hhi_from_sums(total: Column, sum_sq: Column) -> Column:
    """Herfindahl-Hirschman index from a total and a sum of squared values.

    ``10000 * sum(v^2) / (sum v)^2``: the sum of squared percentage shares,
    between 0 and 10,000; 0 when the total is not positive. Multiplying
    before dividing keeps equal shares exact (five equal shares give 2000).
    """
    return F.when(
        total > 0, F.lit(10000.0) * _d(sum_sq) / (_d(total) * _d(total))
    ).otherwise(F.lit(0.0))
