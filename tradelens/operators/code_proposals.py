"""Product codes for feed rows that came with a label but without a usable code.

A row's label is matched with the product catalogue although it may be
misspelt or cut short. Comparing every label with every product is avoided
by an index of short letter groups: two edits can spoil at most two of three
separate groups of a label, so a product within two edits has one of them
unchanged, at most two places away. Only products found this way are
compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.catalogue import clean_label
from tradelens.sources.flow_records import normalize_records

MAX_EDITS = 2
GROUP_LETTERS = 4
#: What ends a label that was cut to fit.
CUT_MARK = "..."


def _label_groups(labels: DataFrame) -> DataFrame:
    """Three separate letter groups of each text, shorter ones for short texts; below three letters they are empty."""
    third = F.floor(F.length("text") / (MAX_EDITS + 1)).cast("int")
    size = F.least(third, F.lit(GROUP_LETTERS))
    groups = F.transform(F.array(*map(F.lit, range(MAX_EDITS + 1))), lambda i: F.struct(
        (i * third).alias("place"), F.substring(F.col("text"), i * third + 1, size).alias("letters")))
    return labels.select("*", F.inline(F.array_distinct(groups)))


def _product_groups(products: DataFrame) -> DataFrame:
    """Every letter group of each product name, of every size that a label can ask for."""
    def of(size: int):
        last = F.length("name") - size if size else F.lit(0)
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda place: F.struct(
            place.alias("found_at"), F.substring(F.col("name"), place + 1, F.lit(size)).alias("letters")))).otherwise(F.array())

    return products.select("*", F.inline(F.concat(*map(of, range(GROUP_LETTERS + 1)))))


def closest_products(labels: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The nearest products of each distinct ``label``, if any is within two edits.

    Case doesn't count. A label cut short with ``...`` is compared with as
    much of the product's name as it shows. Returns label, distance,
    candidates (codes at that distance) and the smallest of these codes.
    """
    asked = labels.select("label").distinct().select(
        "label", F.col("label").endswith(CUT_MARK).alias("cut"),
        F.lower(F.regexp_replace("label", r"\.\.\.$", "")).alias("text"))
    products = catalogue.filter(~F.col("label").endswith(CUT_MARK)).select("code", F.lower("label").alias("name"))
    met = _label_groups(asked).join(_product_groups(products), "letters").filter(
        F.abs(F.col("found_at") - F.col("place")) <= MAX_EDITS)
    shown = F.when(F.col("cut"), F.left("name", F.length("text"))).otherwise(F.col("name"))
    near = met.withColumn("distance", F.levenshtein("text", shown, MAX_EDITS)).filter(F.col("distance") >= 0)
    at_distance = near.groupBy("label", "distance").agg(
        F.count_distinct("code").alias("candidates"), F.min("code").alias("code"))
    return at_distance.groupBy("label").agg(F.min(F.struct("distance", "candidates", "code")).alias("best")).select("label", "best.*")


def missing_code_proposals(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """A product code for each labelled feed row that was rejected for its code.

    One row per ``record_id``. ``code`` is null where several products are
    equally near (``candidates`` counts them) or none is near enough.
    """
    rejected = normalize_records(records).filter(F.col("reason") == "bad_code").select(
        "record_id", clean_label(F.col("label")).alias("label")).filter(F.col("label").isNotNull()).dropDuplicates(["record_id"])
    return rejected.join(closest_products(rejected, catalogue), "label", "left").select(
        "record_id", "label", F.when(F.col("candidates") == 1, F.col("code")).alias("code"), "distance",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))
