"""In-place merges and streaming ingestion (feed rows made up for the test)."""

import os
import tempfile

from pyspark.sql import functions as F

from feed_rows import feed, row
from tradelens.sinks.merge import merge_feed_batch, read_quarantine
from tradelens.sources.flow_records import FLOW_COLUMNS, clean_flow_records
from tradelens.streaming.ingest import start_feed_stream


def current(spark, path):
    return {(r.flow, r.code, r.year): (r.value, r.revision) for r in spark.read.parquet(path).select(*FLOW_COLUMNS).collect()}


def test_merge_replaces_only_by_higher_revision_and_is_idempotent(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    flows = os.path.join(base, "flows")
    first = [row("AAA", "BBB", "M", "07", 2024, 10, revision=2, received=0),
             row("AAA", "BBB", "M", "08", 2023, 5, revision=1, received=0)]
    merge_feed_batch(spark, feed(spark, first), flows)
    batch = [row("AAA", "BBB", "M", "07", 2024, 99, revision=1, received=10),
             row("AAA", "BBB", "M", "08", 2023, 6, revision=2, received=10),
             row("AAA", "BBB", "X", "09", 2022, 1, revision=1, received=10)]
    merge_feed_batch(spark, feed(spark, batch), flows)
    once = current(spark, flows)
    merge_feed_batch(spark, feed(spark, batch), flows)
    assert current(spark, flows) == once
    assert once == {("M", "07", 2024): (10, 2), ("M", "08", 2023): (6, 2), ("X", "09", 2022): (1, 1)}


def test_stream_restart_gives_the_batch_result(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, flows = os.path.join(base, "landing"), os.path.join(base, "flows")
    quarantine, checkpoint = os.path.join(base, "quarantine"), os.path.join(base, "checkpoint")
    part1 = [row("AAA", "BBB", "M", "07", 2024, 10, revision=1, received=0, record_id=101),
             row("AAA", "BBB", None, "07", 2024, 10, revision=1, received=1, record_id=102)]
    part2 = [row("AAA", "BBB", "M", "07", 2024, 20, revision=2, received=5, record_id=103),
             row("AAA", "BBB", "M", "07", 2024, 10, revision=1, received=0, record_id=101),
             row("AAA", "BBB", None, "07", 2024, 10, revision=1, received=1, record_id=102),
             row("AAA", "BBB", "X", "08", 2021, 3, revision=1, received=6, record_id=104)]
    feed(spark, part1).write.mode("append").parquet(landing)
    start_feed_stream(spark, landing, flows, quarantine, checkpoint).awaitTermination()
    feed(spark, part2).write.mode("append").parquet(landing)
    start_feed_stream(spark, landing, flows, quarantine, checkpoint).awaitTermination()
    expected = clean_flow_records(feed(spark, part1 + part2)).select(*FLOW_COLUMNS)
    got = spark.read.parquet(flows).select(*FLOW_COLUMNS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert [r.record_id for r in read_quarantine(spark, quarantine).collect()] == [102]
    assert got.filter(F.col("code") == "07").first().value == 20
