"""Panel refreshes, silence alerts and code proposals (feed rows made up for the test)."""

import os
import tempfile

from feed_rows import BASE, feed, row
from frames import data_root
from pyspark.sql import functions as F
from tradelens.operators.code_proposals import closest_products
from tradelens.operators.panel import PANEL_COLUMNS, build_panel
from tradelens.plans.refresh import PANEL_KEY, PANEL_VALUES, refresh_panel, store_panel
from tradelens.sources.flow_records import clean_flow_records
from tradelens.streaming.silence import start_silence_stream

DAY = 24 * 60
BY_REPORTER = ("reporter",)


def panel_rows(panel):
    return sorted(map(tuple, panel.select(*PANEL_COLUMNS).collect()))


def refreshed(spark, first, batch):
    """Panel before, changes, changes of the same batch again, stored panel, and panel built anew."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    flows, panel = os.path.join(base, "flows"), os.path.join(base, "panel")
    store_panel(spark, first, flows, os.path.join(base, "quarantine"), panel, partition_by=BY_REPORTER)
    before = spark.createDataFrame(spark.read.parquet(panel).select(*PANEL_COLUMNS).collect(), build_panel(clean_flow_records(first)).schema)
    changes, again = (refresh_panel(spark, batch, flows, panel, os.path.join(base, name), partition_by=BY_REPORTER) for name in ("changes", "again"))
    return before, changes, again, spark.read.parquet(panel), build_panel(clean_flow_records(first.unionByName(batch)))


def test_refresh_reports_only_changed_values(spark):
    first = feed(spark, [row("AAA", "BBB", "M", "07", 2022, 10), row("BBB", "AAA", "X", "07", 2022, 9),
                         row("CCC", "DDD", "M", "08", 2022, 4)])
    batch = feed(spark, [row("AAA", "BBB", "M", "07", 2022, 12, revision=2), row("CCC", "DDD", "M", "08", 2022, 4, revision=2),
                         row("BBB", "WLD", "X", "07", 2023, 50), row("CCC", "EEE", "X", "09", 2024, 1)])
    _, changes, again, stored, anew = refreshed(spark, first, batch)
    assert panel_rows(stored) == panel_rows(anew)
    assert again.count() == 0
    found = {(r.reporter, r.partner, r.chapter, r.year): (r.change, r.old_imports, r.imports) for r in changes.collect()}
    assert found == {
        ("AAA", "BBB", "07", 2022): ("changed", 10, 12),
        ("AAA", "BBB", "07", 2023): ("changed", 0, 0),  # the partner's trade with the world
        ("BBB", "AAA", "07", 2023): ("changed", 0, 0),
        **{("CCC", "EEE", "09", year): ("new", None, 0) for year in range(2021, 2025)},
    }


def test_refresh_of_a_whole_feed_equals_a_new_panel(spark):
    for folder in ("sf0.001", "odd"):
        records = spark.read.parquet(os.path.join(data_root(), folder, "flow_records.parquet"))
        early = F.col("received_at") < F.lit("2025-06-01").cast("timestamp")
        before, changes, again, stored, anew = refreshed(spark, records.filter(early), records.filter(~early))
        assert panel_rows(stored) == panel_rows(anew)
        assert again.count() == 0
        columns = [*PANEL_KEY, *PANEL_VALUES]
        expected = {tuple(r) for r in anew.select(*columns).collect()} - {tuple(r) for r in before.select(*columns).collect()}
        assert expected and sorted(expected) == sorted(tuple(r) for r in changes.select(*columns).collect())


def test_late_row_takes_back_an_alert(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, alerts, checkpoint = (os.path.join(base, name) for name in ("landing", "alerts", "checkpoint"))

    def after(*arrivals):
        rows = [row(reporter, "BBB", None, "?", 2024, "", received=day * DAY) for reporter, day in arrivals]
        feed(spark, rows).write.mode("append").parquet(landing)
        start_silence_stream(spark, landing, alerts, checkpoint).awaitTermination()
        return sorted((r.reporter, (r.silent_since - BASE).days, (r.alert_at - BASE).days, r.resumed_at and (r.resumed_at - BASE).days)
                      for r in spark.read.parquet(alerts).collect())

    assert after(("AAA", 0), ("CCC", 0), ("CCC", 180)) == []  # exactly 180 days are no silence yet
    assert after((" aaa", 300), ("CCC", 301)) == [("AAA", 0, 180, 300)]
    assert after(("AAA", 150), ("CCC", 482)) == [("AAA", 300, 480, None), ("CCC", 301, 481, 482)]


def test_closest_products_of_misspelt_and_cut_labels(spark):
    names = [("01", "Live animals"), ("02", "Meat"), ("03", "Meal"), ("04", "Worked dairy goods"), ("05", "Cut names..."), ("06", None)]
    catalogue = spark.createDataFrame(names, "code string, label string")
    asked = ["LIVE ANIMALS", "Lve animlas", "ive animal", "Meat", "Mea", "Worked da...", "Wroked da...", "Cut names", "M...", "Dairy"]
    found = closest_products(spark.createDataFrame([(x,) for x in asked], "label string"), catalogue)
    assert {r.label: (r.distance, r.candidates, r.code) for r in found.collect()} == {
        "LIVE ANIMALS": (0, 1, "01"), "ive animal": (2, 1, "01"), "Meat": (0, 1, "02"), "Mea": (1, 2, "02"),
        "Worked da...": (0, 1, "04"), "Wroked da...": (2, 1, "04"), "M...": (0, 2, "02"),
    }
