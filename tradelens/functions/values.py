"""Parsing of submitted trade values.

Values arrive as text. Only a plain decimal or exponent number is a value;
anything else (thousands separators, ``n/a``, ``NaN``, empty, NULL) counts as
zero, because zero means "no trade" in these statistics. Amounts are kept as
``decimal(20,3)`` so sums are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(20,3)"
SUM_TYPE = "decimal(38,3)"

# A signed plain decimal or exponent number, e.g. 12, 12.500, .5, 1.23e+04.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _parsed(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(VALUE_TYPE))


def parse_value(text: Column) -> Column:
    """Amount of a value text, 0 when it is not a plain number.

    Numbers too large for ``decimal(20,3)`` are also 0; ``is_oversized``
    finds them. More than three decimals round half up.
    """
    return F.coalesce(_parsed(text), F.lit(0).cast(VALUE_TYPE))


def is_oversized(text: Column) -> Column:
    """True for a plain number that is too large for ``decimal(20,3)``.

    Such a number has an exponent or more than 17 digits, so most texts are
    told apart without parsing them.
    """
    may_be = (F.length(text) > 17) | F.contains(F.upper(text), F.lit("E"))
    return F.coalesce(may_be, F.lit(False)) & F.coalesce(F.trim(text).rlike(NUMBER_PATTERN), F.lit(False)) & _parsed(text).isNull()


def zero_amount() -> Column:
    """A zero of the summed-amount type."""
    return F.lit(0).cast(SUM_TYPE)


def as_amount(c: Column) -> Column:
    """An amount cast to the summed-amount type, NULL read as 0."""
    return F.coalesce(c.cast(SUM_TYPE), zero_amount())
