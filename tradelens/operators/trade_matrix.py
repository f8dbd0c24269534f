"""Trade between countries as a matrix per year: reconciled, and compared with what size lets expect.

A year's matrix has at most one row per pair of countries, so steps that
gather a country's or a year's rows are bounded by the country list.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.values import SUM_TYPE
from tradelens.sinks.writers import ensure_checkpoint_dir

#: A sweep leaves at most a quarter of the factors' distance (in logarithms) from the solution, so
#: this many bring amounts that differ by twelve digits to the solution's last digit.
SWEEPS, SWEEPS_PER_CHECKPOINT = 27, 9


def reconciled_trade_matrix(filled: DataFrame) -> DataFrame:
    """One value per exporter, importer and year between what both sides declare.

    ``filled`` are bilateral figures with unreported years rebuilt from
    partners. The mean of both sides is multiplied by one factor per exporter
    and one per importer and year. Each factor is the country's own total
    divided by that of the reconciled values, so it meets the totals half way.

    Factors are found by proportional fitting: each is the square root of the
    total over the sum that the other side's factors give, exporters and
    importers in turn.
    """
    ensure_checkpoint_dir(filled.sparkSession)
    is_x = F.col("flow") == "X"
    exporter = F.when(is_x, F.col("reporter")).otherwise(F.col("partner"))
    importer = F.when(is_x, F.col("partner")).otherwise(F.col("reporter"))
    matrix = filled.groupBy(exporter.alias("exporter"), importer.alias("importer"), "year").agg(
        F.sum(F.when(is_x, F.col("value"))).cast(SUM_TYPE).alias("exporter_says"),
        F.sum(F.when(~is_x, F.col("value"))).cast(SUM_TYPE).alias("importer_says"))
    sides = {"exporter": F.coalesce("exporter_says", "importer_says"), "importer": F.coalesce("importer_says", "exporter_says")}

    def total(value: Column, country: str) -> Column:
        return F.sum(value).over(Window.partitionBy(country, "year"))

    matrix = matrix.withColumn("_start", ((sides["exporter"] + sides["importer"]) / 2).cast("double")).filter("_start > 0")
    matrix = matrix.select("*", *(total(sides[c], c).cast("double").alias(f"_{c}_total") for c in sides),
                           *(F.lit(1.0).alias(f"_{c}_factor") for c in sides))
    for sweep in range(SWEEPS):
        for country, other in (("exporter", "importer"), ("importer", "exporter")):
            given = total(F.col("_start") * F.col(f"_{other}_factor"), country)
            matrix = matrix.withColumn(f"_{country}_factor", F.when(
                F.col(f"_{country}_total") > 0, F.sqrt(F.col(f"_{country}_total") / given)).otherwise(1.0))
        if sweep % SWEEPS_PER_CHECKPOINT == SWEEPS_PER_CHECKPOINT - 1:
            matrix = matrix.checkpoint()
    value = F.col("_start") * F.col("_exporter_factor") * F.col("_importer_factor")
    return matrix.select("exporter", "importer", "year", "exporter_says", "importer_says", value.alias("value"))


_SIZES = ["_supply", "_demand", "_region"]


def trade_expectation(filled: DataFrame, countries: DataFrame) -> DataFrame:
    """Exports of each pair and year against what both countries' sizes and regions let expect.

    A gravity model: for each year by itself, the logarithm of exports is
    fitted by least squares to those of the exporter's exports to all and of
    all exports to the importer, and to whether both lie in one region. Spark
    sums the normal equations; their solution is a few numbers per year.
    """
    exports = filled.filter("flow = 'X'").groupBy(F.col("reporter").alias("exporter"), F.col("partner").alias("importer"), "year").agg(
        F.sum("value").cast(SUM_TYPE).alias("exports")).filter("exports > 0")
    regions = countries.groupBy("country_code").agg(F.min("region").alias("region"))
    for side in ("exporter", "importer"):
        exports = exports.join(regions.toDF(side, f"_{side}_region"), side, "left")

    def size(country: str) -> Column:
        return F.log(F.sum("exports").over(Window.partitionBy(country, "year")).cast("double"))

    rows = exports.select(
        "exporter", "importer", "year", "exports",
        F.coalesce(F.col("_exporter_region") == F.col("_importer_region"), F.lit(False)).alias("same_region"),
        F.log(F.col("exports").cast("double")).alias("_exports"), size("exporter").alias("_supply"), size("importer").alias("_demand"),
    ).withColumn("_region", F.col("same_region").cast("double"))
    names = ["_exports", *_SIZES]
    centred = rows.select("*", *(F.avg(c).over(Window.partitionBy("year")).alias(f"{c}_mean") for c in names)).select(
        "*", *((F.col(c) - F.col(f"{c}_mean")).alias(f"{c}_off") for c in names))
    products = [F.sum(F.col(f"{a}_off") * F.col(f"{b}_off")) for a in _SIZES for b in names]
    weights = []
    for year, *sums in centred.groupBy("year").agg(*products).collect():
        equations = np.array(sums).reshape(len(_SIZES), len(names))
        scale = np.sqrt(np.maximum(equations[:, 1:].diagonal(), 1e-300))
        # The pseudo-inverse gives one of the solutions where there are several.
        solution = np.linalg.pinv(equations[:, 1:] / np.outer(scale, scale), rcond=1e-10, hermitian=True) @ (equations[:, 0] / scale)
        weights.append((year, *(solution / scale).tolist()))
    fitted = rows.sparkSession.createDataFrame(weights, "year int, " + ", ".join(f"{c}_weight double" for c in _SIZES))
    expected = F.exp(F.col("_exports_mean") + sum(F.col(f"{c}_off") * F.col(f"{c}_weight") for c in _SIZES))
    return centred.join(fitted, "year").withColumn("expected", expected).select(
        "exporter", "importer", "year", "exports", "same_region", "expected", (F.col("exports").cast("double") / F.col("expected")).alias("ratio"))
