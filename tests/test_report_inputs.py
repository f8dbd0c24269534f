"""Report jobs that share stored tables, and labels cut to fit."""

import os

from pyspark.sql import functions as F

from frames import data_root
from tradelens.functions.labels import grouped_text, short_label
from tradelens.plans import feed, jobs


def test_second_report_reads_no_feed(spark, monkeypatch):
    data_dir = os.path.join(data_root(), "sf0.001")
    inputs = jobs.report_inputs(spark, data_dir)
    expected = {r.table: r.rows for r in jobs.report_bundle(spark, data_dir).collect()}

    def no_feed(*_):
        raise AssertionError("the feed is read again")

    monkeypatch.setattr(feed, "read_feed", no_feed)
    assert {r.table: r.rows for r in jobs.report_bundle(spark, data_dir, inputs).collect()} == expected


def test_labels_are_cut_to_fit(spark):
    rows = spark.createDataFrame([("Käse und Quark",), (None,)], "label string")
    got = rows.select(short_label(F.col("label"), 4), short_label(F.col("label"), 99), short_label(F.col("label"), 4, F.lit(None))).collect()
    assert [tuple(r) for r in got] == [("Käse", "Käse und Quark", "Käse"), ("N/A", "N/A", None)]


def test_amounts_round_halves_to_even(spark):
    amounts = spark.createDataFrame([(x,) for x in (1234.5, 1235.5, -0.4, -1234567.0, 0.0)], "x double")
    assert [r[0] for r in amounts.select(grouped_text(F.col("x"))).collect()] == ["1,234", "1,236", "-0", "-1,234,567", "0"]
