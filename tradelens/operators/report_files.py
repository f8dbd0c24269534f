"""Analyses of parsed report files: export potential and agreement with the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.values import SUM_TYPE
from tradelens.operators.classify import macro_sector_of
from tradelens.operators.panel import FIRST_YEAR, LAST_YEAR, PAIR
from tradelens.operators.ranking import rank_rows
from tradelens.sources.flow_records import WORLD


def _chapter() -> Column:
    return F.lpad(F.col("code"), 2, "0").alias("chapter")


def _sum_where(condition: Column, name: str) -> Column:
    """Sum of the values that meet a condition, null if none does."""
    return F.sum(F.when(condition, F.col("value"))).cast(SUM_TYPE).alias(name)


def export_potential(report_rows: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Chapters of every pair by what the reporter could sell more of to the partner.

    The potential is the smaller of what the reporter exports and what the
    partner imports worldwide, less what the one sells the other already.
    It is negative where a file's figures conflict.
    """
    series = ("exports", "reporter_world_exports", "partner_world_imports")
    rows = report_rows.filter((F.col("year") == year) & F.col("series").isin(*series))
    sums = rows.groupBy(*PAIR, _chapter()).agg(*[_sum_where(F.col("series") == s, s) for s in series])
    possible = F.least("reporter_world_exports", "partner_world_imports") - F.col("exports")
    ranked = rank_rows(sums.withColumn("potential", possible.cast(SUM_TYPE)), [F.col("potential").desc(), F.col("chapter").asc()])
    return ranked.select(*PAIR, "chapter", macro_sector_of(F.col("chapter")).alias("macro_sector"), *series, "potential", "rank")


def feed_file_reconciliation(flows: DataFrame, report_rows: DataFrame, y0: int = FIRST_YEAR, y1: int = LAST_YEAR) -> DataFrame:
    """Figures of the feed against those of the report files, per pair, chapter and year.

    A source without such a figure gives null, and so does the difference
    (feed minus file). ``found_in`` tells which source has an import or
    export figure: ``both``, ``feed`` or ``file``. Both sources go through
    one aggregation instead of a join; the reporter's exports to the world
    then reach its pairs by a window that holds one row per partner.
    """
    from_feed = flows.filter(F.col("year").between(y0, y1)).select(
        *PAIR, "chapter", "year", F.concat(F.lit("feed "), F.col("flow")).alias("series"), F.col("value").cast(SUM_TYPE).alias("value"))
    from_files = report_rows.filter(F.col("year").between(y0, y1) & (F.col("partner") != WORLD)).select(
        *PAIR, _chapter(), "year", "series", "value")
    series = F.col("series")
    sums = from_feed.unionByName(from_files).groupBy(*PAIR, "chapter", "year").agg(
        _sum_where(series == "feed M", "feed_imports"), _sum_where(series == "imports", "file_imports"),
        _sum_where(series == "feed X", "feed_exports"), _sum_where(series == "exports", "file_exports"),
        _sum_where(series == "reporter_world_exports", "file_world_exports"),
    )
    world = F.max(F.when(F.col("partner") == WORLD, F.col("feed_exports"))).over(Window.partitionBy("reporter", "chapter", "year"))
    in_feed = F.coalesce("feed_imports", "feed_exports").isNotNull()
    in_file = F.coalesce("file_imports", "file_exports").isNotNull()
    rows = sums.withColumn("feed_world_exports", world).filter((F.col("partner") != WORLD) & (in_feed | in_file))
    compared = []
    for name in ("imports", "exports", "world_exports"):
        feed, file = F.col(f"feed_{name}"), F.col(f"file_{name}")
        compared += [feed, file, (feed - file).cast(SUM_TYPE).alias(f"{name}_difference")]
    return rows.select(*PAIR, "chapter", "year", *compared,
                       F.when(in_feed & in_file, "both").when(in_feed, "feed").otherwise("file").alias("found_in"))
