"""Trade balance, coverage and dependency summaries.

All summaries group the panel by pair (and macro-sector or year) with exact
decimal sums; ratios are computed on the sums afterwards. Year selection is
a conditional sum inside one aggregation, so a first-year/last-year summary
reads the panel once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.labels import (
    coverage_band,
    coverage_status,
    dependency_band,
    net_position,
)
from tradelens.functions.ratios import plain_pct, plain_ratio, scale_amount, smoothed_pct
from tradelens.functions.values import SUM_TYPE, as_amount
from tradelens.operators.panel import FIRST_YEAR, LAST_YEAR, PAIR, year_range
from tradelens.operators.ranking import rank_rows

SECTOR_KEY = PAIR + ["macro_sector"]


def _sum(col: str):
    return F.sum(col).cast(SUM_TYPE)


def _year_sum(col: str, year: int):
    return as_amount(F.sum(F.when(F.col("year") == year, F.col(col))))


def sector_totals(panel: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Imports, exports and balance per pair and macro-sector in one year."""
    return (
        panel.filter(F.col("year") == year)
        .groupBy(*SECTOR_KEY)
        .agg(_sum("imports").alias("imports"), _sum("exports").alias("exports"), _sum("balance").alias("balance"))
    )


def trade_totals(panel: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Product count, totals, balance and plain coverage per pair in a year."""
    t = panel.filter(F.col("year") == year).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("products"),
        _sum("imports").alias("imports"),
        _sum("exports").alias("exports"),
    )
    return t.select(
        *PAIR, "products", "imports", "exports",
        (F.col("exports") - F.col("imports")).cast(SUM_TYPE).alias("balance"),
        plain_pct(F.col("exports"), F.col("imports")).alias("coverage"),
    )


def yearly_summary(panel: DataFrame) -> DataFrame:
    """Totals, balance, deficit ratio and coverage per pair and year."""
    t = panel.groupBy(*PAIR, "year").agg(_sum("imports").alias("imports"), _sum("exports").alias("exports"))
    return t.select(
        *PAIR, "year", "imports", "exports",
        (F.col("exports") - F.col("imports")).cast(SUM_TYPE).alias("balance"),
        plain_ratio(F.col("imports"), F.col("exports")).alias("deficit_ratio"),
        plain_pct(F.col("exports"), F.col("imports")).alias("coverage"),
    )


def sector_summary(panel: DataFrame, y0: int = FIRST_YEAR, y1: int = LAST_YEAR) -> DataFrame:
    """First- and last-year sector figures, smoothed coverage and balance change.

    Ranked by last-year balance ascending (worst first), ties by name.
    """
    t = panel.groupBy(*SECTOR_KEY).agg(
        _year_sum("imports", y0).alias("imports_y0"),
        _year_sum("exports", y0).alias("exports_y0"),
        _year_sum("balance", y0).alias("balance_y0"),
        _year_sum("imports", y1).alias("imports_y1"),
        _year_sum("exports", y1).alias("exports_y1"),
        _year_sum("balance", y1).alias("balance_y1"),
    )
    t = t.withColumn("coverage", smoothed_pct(F.col("exports_y1"), F.col("imports_y1"))).withColumn(
        "balance_change", (F.col("balance_y1") - F.col("balance_y0")).cast(SUM_TYPE)
    )
    t = rank_rows(t, [F.col("balance_y1").asc(), F.col("macro_sector").asc()])
    return t.select(
        *SECTOR_KEY, "imports_y0", "exports_y0", "balance_y0", "imports_y1", "exports_y1", "balance_y1",
        "coverage", "balance_change", "rank",
    )


def sector_trend(panel: DataFrame) -> DataFrame:
    """Summed balance per pair, macro-sector and year."""
    return panel.groupBy(*SECTOR_KEY, "year").agg(_sum("balance").alias("balance"))


def balance_year_matrix(panel: DataFrame, y0: int = FIRST_YEAR, y1: int = LAST_YEAR) -> DataFrame:
    """Macro-sector by year matrix of summed balance, one column per year."""
    years = year_range(y0, y1)
    return panel.groupBy(*SECTOR_KEY).agg(*[_year_sum("balance", y).alias(f"balance_{y}") for y in years])


def distinct_sectors(panel: DataFrame) -> DataFrame:
    """The macro-sectors present in each pair's panel."""
    return panel.select(*SECTOR_KEY).distinct()


def dependency_index(panel: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Import dependency ``M / (M + X + 1) * 100`` per macro-sector.

    ``position`` is ``Exporter`` only when exports exceed imports. Ranked by
    dependency descending, ties by name.
    """
    t = sector_totals(panel, year)
    t = t.withColumn("dependency", smoothed_pct(F.col("imports"), F.col("imports") + F.col("exports")))
    t = t.withColumn("position", net_position(F.col("imports"), F.col("exports"))).withColumn(
        "band", dependency_band(F.col("dependency"))
    )
    t = rank_rows(t, [F.col("dependency").desc(), F.col("macro_sector").asc()])
    return t.select(*SECTOR_KEY, "imports", "exports", "dependency", "position", "band", "rank")


def opportunity_gap(panel: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Per macro-sector: smoothed coverage with band and the gap ``M - X``.

    Ranked by gap descending: the sectors with most imports to replace by
    exports come first.
    """
    t = sector_totals(panel, year)
    t = t.withColumn("coverage", smoothed_pct(F.col("exports"), F.col("imports")))
    t = t.withColumn("coverage_band", coverage_band(F.col("coverage"))).withColumn(
        "gap", (F.col("imports") - F.col("exports")).cast(SUM_TYPE)
    )
    t = rank_rows(t, [F.col("gap").desc(), F.col("macro_sector").asc()])
    return t.select(*SECTOR_KEY, "imports", "exports", "balance", "coverage", "coverage_band", "gap", "rank")


def coverage_ranking(panel: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Macro-sectors by smoothed coverage, marked ``SURPLUS`` or ``DEFICIT``."""
    t = sector_totals(panel, year).withColumn("coverage", smoothed_pct(F.col("exports"), F.col("imports")))
    t = t.withColumn("status", coverage_status(F.col("coverage")))
    t = rank_rows(t, [F.col("coverage").desc(), F.col("macro_sector").asc()])
    return t.select(*PAIR, "rank", "macro_sector", "coverage", "status")


def split_by_sign(panel: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Surplus and deficit macro-sectors, each side ranked by balance size.

    A zero balance is on neither side.
    """
    t = sector_totals(panel, year).filter(F.col("balance") != 0)
    t = t.withColumn("side", F.when(F.col("balance") > 0, F.lit("surplus")).otherwise(F.lit("deficit")))
    t = rank_rows(t, [F.abs(F.col("balance")).desc(), F.col("macro_sector").asc()], partition=PAIR + ["side"])
    return t.select(*PAIR, "side", "rank", "macro_sector", "balance")


def surplus_deficit_summary(panel: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Total deficit and surplus over macro-sectors, net, and side counts.

    A two-level aggregate: sectors first, then per pair. An empty side is 0.
    """
    t = sector_totals(panel, year)
    b = F.col("balance")
    zero = F.lit(0).cast(SUM_TYPE)
    return t.groupBy(*PAIR).agg(
        F.abs(as_amount(F.sum(F.when(b < 0, b).otherwise(zero)))).cast(SUM_TYPE).alias("deficit_total"),
        as_amount(F.sum(F.when(b > 0, b).otherwise(zero))).alias("surplus_total"),
        _sum("balance").alias("net"),
        F.count_if(b < 0).alias("deficit_sectors"),
        F.count_if(b > 0).alias("surplus_sectors"),
    )


def worst_sectors(panel: DataFrame, year: int = LAST_YEAR, n: int = 5) -> DataFrame:
    """The ``n`` lowest-balance macro-sectors and their combined size.

    No sign filter: a pair with few deficits also lists its smallest
    surpluses. ``worst_total`` is ``abs`` of the kept balances' sum.
    """
    t = rank_rows(sector_totals(panel, year), [F.col("balance").asc(), F.col("macro_sector").asc()])
    t = t.filter(F.col("rank") <= n)
    t = t.withColumn("worst_total", F.abs(F.sum("balance").over(Window.partitionBy(*PAIR))).cast(SUM_TYPE))
    return t.select(*PAIR, "rank", "macro_sector", "balance", "worst_total")


def balance_waterfall(panel: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Waterfall of macro-sector balances in billions, closed by the net.

    Steps follow balance ascending (ties by name); each step starts where
    the previous ended. The closing ``NET BALANCE`` step runs from 0 to the
    pair's total.
    """
    t = sector_totals(panel, year).withColumn("balance_bn", scale_amount(F.col("balance"), "billions"))
    order = [F.col("balance").asc(), F.col("macro_sector").asc()]
    running = Window.partitionBy(*PAIR).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = rank_rows(t, order, name="step").withColumn("end_bn", F.sum("balance_bn").over(running))
    steps = t.select(
        *PAIR, "step", "macro_sector", "balance_bn",
        (F.col("end_bn") - F.col("balance_bn")).alias("start_bn"), "end_bn",
    )
    net = t.groupBy(*PAIR).agg(
        (F.max("step") + 1).cast("int").alias("step"),
        scale_amount(F.sum("balance"), "billions").alias("balance_bn"),
    )
    net = net.select(
        *PAIR, "step", F.lit("NET BALANCE").alias("macro_sector"), "balance_bn",
        F.lit(0.0).alias("start_bn"), F.col("balance_bn").alias("end_bn"),
    )
    return steps.unionByName(net)


def sector_deep_dive(panel: DataFrame, macro_sector: str = "High-Tech & Machinery", year: int = LAST_YEAR) -> DataFrame:
    """One macro-sector's chapters with the sector totals, gap and coverage.

    Ranked by balance ascending, ties by chapter. Pairs without the sector
    give no rows.
    """
    rows = panel.filter((F.col("year") == year) & (F.col("macro_sector") == macro_sector))
    w = Window.partitionBy(*PAIR)
    rows = rows.withColumn("sector_imports", F.sum("imports").over(w).cast(SUM_TYPE)).withColumn(
        "sector_exports", F.sum("exports").over(w).cast(SUM_TYPE)
    )
    rows = rows.withColumn("gap", (F.col("sector_exports") - F.col("sector_imports")).cast(SUM_TYPE)).withColumn(
        "coverage", smoothed_pct(F.col("sector_exports"), F.col("sector_imports"))
    )
    rows = rank_rows(rows, [F.col("balance").asc(), F.col("chapter").asc()])
    return rows.select(
        *PAIR, "chapter", "imports", "exports", "balance", "sector_imports", "sector_exports", "gap", "coverage", "rank"
    )


def sector_products(panel: DataFrame, macro_sector: str = "High-Tech & Machinery") -> DataFrame:
    """All panel rows of one macro-sector, every year."""
    return panel.filter(F.col("macro_sector") == macro_sector).select(
        *PAIR, "chapter", "year", "sector", "imports", "exports", "balance"
    )


def product_coverage(panel: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Smoothed export coverage of imports per chapter in a year."""
    return panel.filter(F.col("year") == year).select(
        *PAIR, "chapter", "imports", "exports", smoothed_pct(F.col("exports"), F.col("imports")).alias("coverage")
    )


def material_products(panel: DataFrame, flow: str = "imports", year: int = LAST_YEAR, minimum: float = 1000) -> DataFrame:
    """Chapters whose flow in a year is strictly above a threshold."""
    if flow not in ("imports", "exports"):
        raise ValueError("flow must be 'imports' or 'exports'")
    rows = panel.filter((F.col("year") == year) & (F.col(flow) > F.lit(minimum)))
    return rows.select(*PAIR, "chapter", "macro_sector", "sector", "imports", "exports", "balance")
