"""Column functions: code and value normalisation, ratios, bands, text."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradelens.functions.codes import hs_chapter, is_total_code, normalize_code, normalize_flow
from tradelens.functions.labels import fixed_text, format_metric, hhi_band
from tradelens.functions.ratios import cagr, clamp, growth_pct, plain_pct, smoothed_pct
from tradelens.functions.values import parse_value


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_value(spark):
    cases = {
        "": 0, "n/a": 0, "NaN": 0, "1,234": 0, "1e3": 1000, "1.5": Decimal("1.5"), None: 0,
        " 42 ": 42, "12.500": Decimal("12.5"), "1.23e+04": 12300, "-5": -5, "Infinity": 0, "1.2345": Decimal("1.235"),
    }
    df = one_column(spark, list(cases)).select("v", parse_value(F.col("v")).alias("p"))
    got = {r.v: r.p for r in df.collect()}
    for text, expected in cases.items():
        assert got[text] == Decimal(expected), text
    assert df.schema["p"].dataType.simpleString() == "decimal(20,3)"


def test_normalize_code_and_chapter(spark):
    cases = {
        "'07": ("07", "07"), "7": ("07", "07"), " 84": ("84", "84"), "'8471": ("8471", "84"),
        "070200": ("0702", "07"), "84 ": ("84", "84"), "'TOTAL": ("TOTAL", None), "": ("", None),
        "123": ("123", "12"),
    }
    df = one_column(spark, list(cases)).select("v", normalize_code(F.col("v")).alias("c"))
    df = df.withColumn("ch", hs_chapter(F.col("c")))
    got = {r.v: (r.c, r.ch) for r in df.collect()}
    assert got == cases


def test_total_and_flow(spark):
    df = one_column(spark, ["'TOTAL", "total", " TOTAL ", "'01", None]).select(is_total_code(F.col("v")).alias("t"))
    assert [r.t for r in df.collect()] == [True, True, True, False, False]
    flows = ["M", "m", " Import", "IMPORTS", "imports", "X", "x ", "Export", "EXPORTS", "exports", "other", None]
    df = one_column(spark, flows).select(normalize_flow(F.col("v")).alias("f"))
    assert [r.f for r in df.collect()] == ["M"] * 5 + ["X"] * 5 + [None, None]


def test_ratios(spark):
    df = spark.createDataFrame([(0, 5), (100, 800), (50, 0), (0, 114)], "a int, b int")
    r = df.select(
        smoothed_pct(F.col("b"), F.col("a")).alias("cov"),
        plain_pct(F.col("b"), F.col("a")).alias("plain"),
        cagr(F.col("a"), F.col("b"), 3).alias("cagr"),
        growth_pct(F.col("a"), F.col("b")).alias("g"),
    ).collect()
    assert r[0].cov == 500.0 and r[0].plain is None
    assert r[1].cagr == pytest.approx(100.0, abs=1e-9)
    assert r[2].cagr == 0.0 and r[3].cagr == 0.0
    assert r[1].g == pytest.approx(700 / 101 * 100)


def test_clamp(spark):
    df = one_column(spark, [1.0, 60.0, 5000.0], "v double").select(clamp(F.col("v"), 50.0, 3000.0).alias("c"))
    assert [r.c for r in df.collect()] == [50.0, 60.0, 3000.0]


def test_hhi_band(spark):
    df = one_column(spark, [10000.0, 2500.0, 1999.9999999999998, 1000.0, 1500.0], "v double")
    got = [r.b for r in df.select(hhi_band(F.col("v")).alias("b")).collect()]
    assert got == ["High concentration", "High concentration", "Moderate concentration",
                   "Low concentration (competitive)", "Moderate concentration"]


def test_format_metric_rounds_exact_binary_value(spark):
    df = one_column(spark, [0.15, 0.125, 2.5, None, 29.74, -0.04], "v double")
    got = [r.t for r in df.select(format_metric(F.col("v"), "percent").alias("t")).collect()]
    assert got == ["0.1%", "0.1%", "2.5%", None, "29.7%", "-0.0%"]
    df = one_column(spark, [3949791.0, 1172048.0], "v double")
    got = [r.t for r in df.select(format_metric(F.col("v"), "billions").alias("t")).collect()]
    assert got == ["$3.95 Billion", "$1.17 Billion"]
    df = one_column(spark, [1588.6, 524.4, 3.37], "v double")
    assert [r.t for r in df.select(format_metric(F.col("v"), "number").alias("t")).collect()] == ["1589", "524", "3"]
    assert [r.t for r in df.select(format_metric(F.col("v"), "multiple").alias("t")).collect()][2] == "3.4x"


def test_display_text_rounds_like_exact_arithmetic(spark):
    values = [0.15, 0.25, 0.125, 2.5, 3.5, 1e-9, -0.04, -0.004, 0.0, 1234567.891, 1.005, 2.675, -1.25]
    df = one_column(spark, [*values, None], "v double")
    rows = df.select("v", *[fixed_text(F.col("v"), d).alias(f"d{d}") for d in range(3)],
                     format_metric(F.col("v"), "signed_percent").alias("signed")).collect()
    for r in rows[:-1]:
        assert (r.d0, r.d1, r.d2, r.signed) == (f"{r.v:.0f}", f"{r.v:.1f}", f"{r.v:.2f}", f"{r.v:+.1f}%")
    assert tuple(rows[-1]) == (None,) * 5
