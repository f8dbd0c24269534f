"""Trade figures that move unlike the rest of their chapter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.values import SUM_TYPE

_SERIES = ["reporter", "partner", "flow", "chapter"]

#: How many quartile ranges beyond the quartiles a change must lie, and what still counts as rounding.
FENCES, ROUNDING = 3, 1e-9


def unusual_figures(flows: DataFrame) -> DataFrame:
    """Figures whose change on the year before lies far outside what the chapter did elsewhere.

    Changes are compared as logarithms, so halving is as far from no change
    as doubling. The peers of a change are those of the same flow, chapter
    and year, at most one per pair of countries; their exact quartiles come
    from one aggregate.
    """
    cells = flows.groupBy(*_SERIES, "year").agg(F.sum("value").cast(SUM_TYPE).alias("value"))
    before = Window.partitionBy(*_SERIES).orderBy("year")
    changes = cells.select(
        "*", F.when(F.lag("year").over(before) == F.col("year") - 1, F.lag("value").over(before)).alias("previous_value"),
    ).filter("previous_value > 0 and value > 0")
    changes = changes.withColumn("change", F.col("value").cast("double") / F.col("previous_value").cast("double"))
    peers = changes.groupBy("flow", "chapter", "year").agg(
        F.percentile(F.log("change"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"), F.count(F.lit(1)).alias("peers"))
    beyond = FENCES * (F.col("q")[2] - F.col("q")[0]) + ROUNDING
    return (changes.join(peers, ["flow", "chapter", "year"])
            .filter((F.log("change") < F.col("q")[0] - beyond) | (F.log("change") > F.col("q")[2] + beyond))
            .select(*_SERIES, "year", "previous_value", "value", "change", F.exp(F.col("q")[1]).alias("typical_change"), "peers"))
