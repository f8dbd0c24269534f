"""Chapter classification tables."""

from pyspark.sql import functions as F

from tradelens.operators.classify import CHAPTER_MACRO_SECTOR, SECTORS, classify, macro_dim, sector_dim


def test_table_sizes():
    assert len(SECTORS) == 41
    assert len(CHAPTER_MACRO_SECTOR) == 50
    assert "18" not in CHAPTER_MACRO_SECTOR


def test_classify_edge_chapters(spark):
    df = spark.createDataFrame([("18",), ("89",), ("25",), ("84",), ("27",), ("99",), (None,)], "chapter string")
    got = {r.chapter: (r.macro_sector, r.sector) for r in classify(df).collect()}
    assert got["18"] == ("Other Industries", "Other Products")
    assert got["89"] == ("High-Tech & Machinery", "Other Products")
    assert got["25"] == ("Other Industries", "Salt, Sulphur, Cement")
    assert got["84"] == ("High-Tech & Machinery", "Machinery & Equipment")
    assert got["27"] == ("Energy & Fuels", "Mineral Fuels & Oils")
    assert got["99"] == ("Other Industries", "Other Products")
    assert got[None] == (None, None)


def test_dimension_frames_match_lookup(spark):
    assert sector_dim(spark).count() == 41
    m = macro_dim(spark)
    assert m.count() == 50
    assert m.filter(F.col("macro_sector") == "Agriculture & Food").count() == 19


def test_classification_is_a_projection(spark):
    df = spark.createDataFrame([("84",)], "chapter string")
    plan = classify(df)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
