"""The latest row of every key, chosen by an aggregate instead of a window.

Feeds and downloads repeat themselves: a figure may be resent many times,
one report downloaded again and again. A ``row_number`` window would ship
every copy of a key to one task before choosing, so a key holding a large
share of the rows would overload that task. ``max_by`` with a struct of the
ordering columns picks the same row, but Spark runs it as a partial
aggregate: each map task keeps one row per key before the shuffle, so a hot
key reaches its reducer as at most one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (compared left to right).

    ``order`` columns are compared descending with NULL lowest, as a window
    ordered ``desc`` would. Rows that tie on every ``order`` column must be
    copies of one another (for example, ``order`` ends in a unique id).
    Columns keep the order of ``rows``.
    """
    rest = [c for c in rows.columns if c not in key and c not in order]
    rank = F.struct(*order)
    # One aggregate per payload column: a column nobody reads downstream is
    # dropped from the plan and from the scan.
    picked = rows.groupBy(*key).agg(
        F.max(rank).alias("_rank"),
        *[F.max_by(F.col(c), rank).alias(c) for c in rest],
    )
    return picked.select(*[F.col("_rank")[c].alias(c) if c in order else F.col(c) for c in rows.columns])


def latest_whole_rows(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Like ``latest_per_key``, for results of which every column is used.

    One aggregate over the whole row carries the ordering columns once
    instead of once per payload column, so less is shuffled and sorted.
    """
    row = F.struct(*order, *[c for c in rows.columns if c not in key and c not in order])
    picked = rows.groupBy(*key).agg(F.max(row).alias("_row"))
    return picked.select(*[F.col(c) if c in key else F.col("_row")[c].alias(c) for c in rows.columns])
