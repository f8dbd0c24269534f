"""The product list: one display name and classification per product code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.codes import hs_chapter
from tradelens.operators.classify import classify

# White space of any kind, no-break spaces included.
_SPACES = r"[\s\p{Z}]+"


def clean_label(raw: Column) -> Column:
    """A submitted label with single spaces and no outer ones; null if nothing is left."""
    label = F.trim(F.regexp_replace(raw, _SPACES, " "))
    return F.when(label != "", label)


def product_catalogue(flows: DataFrame) -> DataFrame:
    """Every product code of the current figures with its best label.

    The label that most figures carry wins; labels cut short with ``...``
    count only where a code has no other, and ties go to the last in code
    point order, so mixed case beats capitals. A chapter that occurs only
    through its headings is listed too, without a label and with 0 figures.
    Figures are counted per code and label first, so a common code reaches
    the second step as a few counts.
    """
    counts = flows.groupBy("code", clean_label(F.col("label")).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    with_chapters = counts.select(F.inline(F.array(
        F.struct("code", "label", "n"),
        F.struct(hs_chapter(F.col("code")).alias("code"), F.lit(None).cast("string").alias("label"), F.lit(0).cast("long").alias("n")),
    )))
    preference = F.when(F.col("label").isNotNull(), F.struct(~F.col("label").endswith("..."), F.col("n"), F.col("label")))
    products = with_chapters.groupBy("code").agg(F.max_by("label", preference).alias("label"), F.sum("n").alias("figures"))
    return classify(products.withColumn("chapter", hs_chapter(F.col("code")))).select(
        "code", "chapter", "label", "sector", "macro_sector", "figures")


def with_chapter_labels(table: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the ``label`` of each row's chapter, null where the catalogue has none."""
    labels = catalogue.filter(F.length("code") == 2).select(F.col("code").alias("chapter"), "label")
    return table.join(labels, "chapter", "left").select(*table.columns, "label")
