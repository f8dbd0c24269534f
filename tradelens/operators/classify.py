"""Chapter classification into sectors and macro-sectors.

Both tables are fixed and tiny (41 and 50 chapters), so they are applied as
literal map lookups inside the projection: no join, no shuffle, and the
expression stays inside whole-stage code generation. ``sector_dim`` and
``macro_dim`` expose the same tables as DataFrames for inspection or joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SECTOR = "Other Products"
DEFAULT_MACRO_SECTOR = "Other Industries"

# Named sector of a two-digit HS chapter (41 chapters); other chapters are
# "Other Products".
SECTORS = {
    "01": "Live Animals",
    "02": "Meat",
    "03": "Fish & Seafood",
    "04": "Dairy Products",
    "07": "Vegetables",
    "08": "Fruits & Nuts",
    "10": "Cereals",
    "11": "Milling Products",
    "12": "Oil Seeds",
    "17": "Sugar",
    "20": "Vegetable Preparations",
    "22": "Beverages",
    "25": "Salt, Sulphur, Cement",
    "26": "Ores, Slag & Ash",
    "27": "Mineral Fuels & Oils",
    "28": "Inorganic Chemicals",
    "29": "Organic Chemicals",
    "30": "Pharmaceuticals",
    "31": "Fertilizers (Phosphates)",
    "38": "Chemical Products",
    "39": "Plastics",
    "40": "Rubber",
    "52": "Cotton",
    "54": "Man-made Filaments",
    "55": "Man-made Staple Fibers",
    "60": "Knitted Fabrics",
    "61": "Knitted Apparel",
    "62": "Woven Apparel",
    "63": "Textile Articles",
    "64": "Footwear",
    "72": "Iron & Steel",
    "73": "Iron/Steel Articles",
    "74": "Copper",
    "75": "Nickel",
    "76": "Aluminum",
    "84": "Machinery & Equipment",
    "85": "Electronics & Electrical",
    "86": "Railway Equipment",
    "87": "Vehicles & Auto Parts",
    "88": "Aircraft & Spacecraft",
    "90": "Precision Instruments",
}

# Chapters of each macro-sector (50 chapters); other chapters, 18 included,
# are "Other Industries".
MACRO_SECTORS = {
    "High-Tech & Machinery": ["84", "85", "86", "87", "88", "89", "90"],
    "Textiles & Apparel": ["52", "54", "55", "60", "61", "62", "63", "64"],
    "Agriculture & Food": [
        "01", "02", "03", "04", "07", "08", "09", "10", "11", "12",
        "15", "16", "17", "19", "20", "21", "22", "23", "24",
    ],
    "Metals & Minerals": ["72", "73", "74", "75", "76"],
    "Chemicals & Pharma": ["28", "29", "30", "31", "32", "33", "34", "38"],
    "Plastics & Rubber": ["39", "40"],
    "Energy & Fuels": ["27"],
}

CHAPTER_MACRO_SECTOR = {ch: group for group, chapters in MACRO_SECTORS.items() for ch in chapters}


def _literal_map(mapping: dict[str, str]) -> Column:
    keys = sorted(mapping)
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(mapping[k]) for k in keys])
    )


def sector_of(chapter: Column) -> Column:
    """Named sector of a chapter, ``Other Products`` if unnamed, NULL for NULL."""
    return F.when(
        chapter.isNotNull(),
        F.coalesce(F.try_element_at(_literal_map(SECTORS), chapter), F.lit(DEFAULT_SECTOR)),
    )


def macro_sector_of(chapter: Column) -> Column:
    """Macro-sector of a chapter, ``Other Industries`` if unlisted, NULL for NULL."""
    return F.when(
        chapter.isNotNull(),
        F.coalesce(
            F.try_element_at(_literal_map(CHAPTER_MACRO_SECTOR), chapter),
            F.lit(DEFAULT_MACRO_SECTOR),
        ),
    )


def classify(df: DataFrame, chapter_col: str = "chapter") -> DataFrame:
    """Add ``sector`` and ``macro_sector`` columns from a chapter column."""
    ch = F.col(chapter_col)
    return df.withColumn("sector", sector_of(ch)).withColumn("macro_sector", macro_sector_of(ch))


def _values_table(spark: SparkSession, rows: list[tuple[str, str]], names: str) -> DataFrame:
    # SQL VALUES plans as a local table scan, unlike createDataFrame on a list.
    body = ", ".join("(" + ", ".join(_sql_str(v) for v in row) + ")" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {body} AS t({names})")


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sector_dim(spark: SparkSession) -> DataFrame:
    """The chapter-to-sector table as a DataFrame ``(chapter, sector)``."""
    return _values_table(spark, sorted(SECTORS.items()), "chapter, sector")


def macro_dim(spark: SparkSession) -> DataFrame:
    """The chapter-to-macro-sector table as a DataFrame ``(chapter, macro_sector)``."""
    return _values_table(spark, sorted(CHAPTER_MACRO_SECTOR.items()), "chapter, macro_sector")
