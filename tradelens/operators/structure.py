"""Trade structure: shares, concentration, composition and comparative advantage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.labels import hhi_band
from tradelens.functions.ratios import hhi_from_sums
from tradelens.functions.values import SUM_TYPE
from tradelens.operators.balance import SECTOR_KEY
from tradelens.operators.panel import LAST_YEAR, PAIR
from tradelens.operators.ranking import rank_rows


def _flow(flow: str) -> str:
    if flow not in ("imports", "exports"):
        raise ValueError("flow must be 'imports' or 'exports'")
    return flow


def _share(value, total):
    return F.when(total > 0, value.cast("double") / total.cast("double") * 100.0).otherwise(0.0)


def product_share(panel: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Each chapter's percentage of the pair's total imports and exports.

    0 when the pair's total is not positive; shares of a positive total
    sum to 100.
    """
    w = Window.partitionBy(*PAIR)
    rows = panel.filter(F.col("year") == year)
    rows = rows.withColumn("_m", F.sum("imports").over(w)).withColumn("_x", F.sum("exports").over(w))
    rows = rows.withColumn("import_share", _share(F.col("imports"), F.col("_m"))).withColumn(
        "export_share", _share(F.col("exports"), F.col("_x"))
    )
    return rows.select(
        *PAIR, "chapter", "import_share", "export_share",
        (F.col("import_share") * F.col("import_share")).alias("import_share_sq"),
        (F.col("export_share") * F.col("export_share")).alias("export_share_sq"),
    )


def concentration_sums(year: int) -> list:
    """Aggregates for the HHI of both directions in ``year``.

    Squares are doubles, as those of large figures exceed any decimal.
    """
    in_year = F.col("year") == year
    out = []
    for flow, short in (("imports", "m"), ("exports", "x")):
        v = F.when(in_year, F.col(flow))
        out.append(F.sum(v).cast(SUM_TYPE).alias(f"_{short}_total"))
        out.append(F.sum(v.cast("double") * v.cast("double")).alias(f"_{short}_sq"))
    return out


def hhi(panel: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Herfindahl-Hirschman concentration of each pair's imports and exports."""
    t = panel.groupBy(*PAIR).agg(*concentration_sums(year))
    t = t.withColumn("import_hhi", hhi_from_sums(F.col("_m_total"), F.col("_m_sq"))).withColumn(
        "export_hhi", hhi_from_sums(F.col("_x_total"), F.col("_x_sq"))
    )
    return t.select(
        *PAIR,
        "import_hhi", hhi_band(F.col("import_hhi")).alias("import_band"),
        "export_hhi", hhi_band(F.col("export_hhi")).alias("export_band"),
    )


def rca(panel: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Revealed comparative advantage of the bilateral export mix.

    ``(X / SX) / (Xw / SXw)``: the chapter's share of the pair's exports
    over its share of the reporter's own world exports, both summed over
    the pair's panel chapters. 0 when ``SX``, ``Xw`` or ``SXw`` is not
    positive.
    """
    w = Window.partitionBy(*PAIR)
    rows = panel.filter(F.col("year") == year)
    rows = rows.withColumn("_sx", F.sum("exports").over(w)).withColumn("_sxw", F.sum("reporter_world_exports").over(w))
    value = rca_value(F.col("exports"), F.col("_sx"), F.col("reporter_world_exports"), F.col("_sxw"))
    return rows.select(*PAIR, "chapter", "macro_sector", "exports", value.alias("rca"), "balance")


def rca_value(x: Column, sx: Column, xw: Column, sxw: Column) -> Column:
    """``(x / sx) / (xw / sxw)``, or 0 when ``sx``, ``xw`` or ``sxw`` is not positive."""
    ok = (sx > 0) & (xw > 0) & (sxw > 0)
    ratio = (x.cast("double") / sx.cast("double")) / (xw.cast("double") / sxw.cast("double"))
    return F.when(ok, ratio).otherwise(0.0)


# A chapter has a strong advantage above this RCA with exports above this amount.
STRONG_RCA = 1.0
MATERIAL_EXPORTS = 100


def is_strong_rca(rca: Column, exports: Column, min_rca: float = STRONG_RCA,
                  min_exports: float = MATERIAL_EXPORTS) -> Column:
    return (rca > min_rca) & (exports > F.lit(min_exports))


def strong_rca(panel: DataFrame, year: int = LAST_YEAR, min_rca: float = STRONG_RCA,
               min_exports: float = MATERIAL_EXPORTS) -> DataFrame:
    """Chapters with ``rca > min_rca`` and ``exports > min_exports``, by RCA."""
    r = rca(panel, year).filter(is_strong_rca(F.col("rca"), F.col("exports"), min_rca, min_exports))
    return rank_rows(r, [F.col("rca").desc(), F.col("chapter").asc()])


def composition_tree(panel: DataFrame, flow: str = "imports", year: int = LAST_YEAR, minimum: float = 1000) -> DataFrame:
    """Material chapters' flow summed per macro-sector and per sector.

    Chapters at or below ``minimum`` are dropped first. One aggregation
    with two grouping sets gives both tree levels in one shuffle.
    """
    flow = _flow(flow)
    rows = panel.filter((F.col("year") == year) & (F.col(flow) > F.lit(minimum)))
    g = rows.groupingSets(
        [[*SECTOR_KEY], [*SECTOR_KEY, "sector"]], *SECTOR_KEY, "sector"
    ).agg(F.sum(flow).cast(SUM_TYPE).alias("value"), F.grouping("sector").alias("_g"))
    level = F.when(F.col("_g") == 1, F.lit("macro_sector")).otherwise(F.lit("sector"))
    return g.select(*PAIR, level.alias("level"), "macro_sector", "sector", "value")


def sector_composition(panel: DataFrame, flow: str = "imports", year: int = LAST_YEAR) -> DataFrame:
    """Macro-sectors with a positive flow and their percentage of the kept total."""
    flow = _flow(flow)
    t = (
        panel.filter(F.col("year") == year)
        .groupBy(*SECTOR_KEY)
        .agg(F.sum(flow).cast(SUM_TYPE).alias("value"))
        .filter(F.col("value") > 0)
    )
    kept = F.sum("value").over(Window.partitionBy(*PAIR))
    return t.select(*SECTOR_KEY, "value", (F.col("value").cast("double") / kept.cast("double") * 100.0).alias("pct"))
