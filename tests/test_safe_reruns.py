"""Reruns and replays lose nothing, double nothing and leave other results alone."""

import os
import tempfile

import pytest
from feed_rows import feed, row
from pyspark.sql.functions import lit

from tradelens.operators.growth import product_growth
from tradelens.operators.panel import bilateral_alignment, build_panel
from tradelens.operators.structure import hhi
from tradelens.sinks import merge
from tradelens.sinks.merge import merge_feed_batch, read_quarantine
from tradelens.sinks.writers import dataset_root, set_aside_path, write_table
from tradelens.sources.flow_records import clean_flow_records


def fresh(spark, name):
    return tempfile.mkdtemp(prefix=name, dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))


def test_merges_without_batch_id_keep_all_rejects(spark):
    folder = fresh(spark, "feed")
    for code in ("bad1", "bad2"):
        merge_feed_batch(spark, feed(spark, [row("AAA", "BBB", "M", code, 2023, 1)]), f"{folder}/flows", f"{folder}/rejects")
    assert {r.hs_code for r in read_quarantine(spark, f"{folder}/rejects").collect()} == {"bad1", "bad2"}


def test_whole_replacement_leaves_no_old_partition(spark):
    path = fresh(spark, "table") + "/t"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for year in (2022, 2023):
            write_table(spark.range(2).selectExpr("id", f"{year} as year"), path, ["year"], dynamic=False)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert {r.year for r in spark.read.parquet(path).collect()} == {2023}


def test_jobs_and_data_folders_have_their_own_folders(spark):
    assert len({dataset_root(spark, d, j) for d in ("/a/sf0.1", "/b/sf0.1") for j in ("one", "two")}) == 4


def test_extreme_figures_do_not_stop_other_pairs(spark):
    rows = [row(r, "WWW", "M", "27", year, value) for r, value in (("AAA", "2e16"), ("BBB", "-1"), ("CCC", "5"))
            for year in (2021, 2024)]
    panel = build_panel(clean_flow_records(feed(spark, rows)))
    assert {r.reporter for r in hhi(panel).collect()} == {r.reporter for r in product_growth(panel).collect()} == {"AAA", "BBB", "CCC"}


def test_a_label_of_one_year_serves_all(spark):
    rows = [row("AAA", "BBB", "X", "27", 2022, 5, label="Fuels"), row("AAA", "BBB", "M", "27", 2023, 5)]
    assert [r.label for r in bilateral_alignment(clean_flow_records(feed(spark, rows))).collect()] == ["Fuels", "Fuels"]


def test_a_replacement_cut_short_is_finished(spark, monkeypatch):
    flows = fresh(spark, "flows") + "/flows"
    merge_feed_batch(spark, feed(spark, [row("AAA", "BBB", "M", "01", 2023, 1), row("AAA", "BBB", "M", "02", 2023, 2)]), flows)
    batch = feed(spark, [row("AAA", "BBB", "M", "02", 2023, 3, revision=2)])

    def stop_midway(rows, path, partition_by=None, dynamic=True):
        write_table(rows.limit(0) if path == flows else rows, path, partition_by, path != flows)
        if path == flows:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(merge, "write_table", stop_midway)
        merge_feed_batch(spark, batch, flows)
    merge_feed_batch(spark, batch, flows)
    assert {(r.code, int(r.value)) for r in spark.read.parquet(flows).collect()} == {("01", 1), ("02", 3)}


def test_a_merge_rewrites_only_partitions_in_which_it_wins(spark):
    flows = fresh(spark, "flows") + "/flows"
    merge_feed_batch(spark, feed(spark, [row(r, "WWW", "M", "01", y, 1, revision=2) for r in ("AAA", "BBB") for y in (2022, 2023)]), flows)
    before = {*spark.read.parquet(flows).inputFiles()}
    merge_feed_batch(spark, feed(spark, [row("AAA", "WWW", "M", "01", 2022, 5, revision=1), row("AAA", "WWW", "M", "01", 2023, 5, revision=3)]), flows)
    after = {*spark.read.parquet(flows).inputFiles()}
    assert len(before) == 4 and [f for f in before - after if "year=2023/reporter=AAA" not in f] == [] and len(before & after) == 3


def test_numbers_too_large_are_listed(spark):
    folder = fresh(spark, "feed")
    rows = [row("AAA", "BBB", "M", code, 2023, value) for code, value in (("01", "1e30"), ("02", "n/a"), ("03", "5"))]
    merge_feed_batch(spark, feed(spark, rows), f"{folder}/flows", f"{folder}/rejects")
    assert [(r.code, r.value_text) for r in spark.read.parquet(set_aside_path(f"{folder}/rejects")).collect()] == [("01", "1e30")]
