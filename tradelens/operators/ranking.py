"""Ranking and top-k per trading pair.

Every ranking is a ``row_number`` over a window partitioned by the pair, so
each window partition holds at most one pair's chapters or macro-sectors (a
bound set by the product classification, not by data volume). Ties are
always broken by a key column so results are deterministic. A ``rank <= n``
filter over ``row_number`` lets Spark insert a partial per-pair limit before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.panel import LAST_YEAR, PAIR


def rank_rows(df: DataFrame, order: list[Column], partition: list[str] | None = None, name: str = "rank") -> DataFrame:
    """Add a 1-based position within each pair (or ``partition``)."""
    w = Window.partitionBy(*(partition or PAIR)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_n(df: DataFrame, order: list[Column], n: int, partition: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of each pair in ``order``, with their rank."""
    return rank_rows(df, order, partition).filter(F.col("rank") <= n)


def _panel_year(panel: DataFrame, year: int) -> DataFrame:
    return panel.filter(F.col("year") == year)


def top_import_products(panel: DataFrame, year: int = LAST_YEAR, n: int = 10) -> DataFrame:
    """Chapters with the largest imports; ``deficit`` is ``abs(balance)``.

    The list is ranked by imports, not by balance, so a chapter in surplus
    can appear with its surplus reported as a deficit size.
    """
    top = top_n(_panel_year(panel, year), [F.col("imports").desc(), F.col("chapter").asc()], n)
    return top.select(
        *PAIR, "rank", "chapter", "imports", "exports", "balance", "macro_sector",
        F.abs(F.col("balance")).alias("deficit"),
    )


def top_surplus_products(panel: DataFrame, year: int = LAST_YEAR, n: int = 10) -> DataFrame:
    """Chapters with the largest balances, whatever their sign."""
    top = top_n(_panel_year(panel, year), [F.col("balance").desc(), F.col("chapter").asc()], n)
    return top.select(*PAIR, "rank", "chapter", "imports", "exports", "balance", "macro_sector")


def top_share_products(panel: DataFrame, flow: str = "exports", year: int = LAST_YEAR, n: int = 10) -> DataFrame:
    """Chapters with the largest flow and their share of the pair's whole total.

    The share is taken against all the pair's chapters, computed before the
    top-``n`` cut.
    """
    if flow not in ("imports", "exports"):
        raise ValueError("flow must be 'imports' or 'exports'")
    rows = _panel_year(panel, year)
    total = F.sum(F.col(flow)).over(Window.partitionBy(*PAIR))
    rows = rows.withColumn("_total", total)
    share = F.when(F.col("_total") > 0, F.col(flow).cast("double") / F.col("_total").cast("double") * 100.0).otherwise(0.0)
    top = top_n(rows.withColumn("share", share), [F.col(flow).desc(), F.col("chapter").asc()], n)
    return top.select(*PAIR, "rank", "chapter", F.col(flow).alias("value"), "share")
