"""Merging new batches into stored tables in place.

Stored tables are partitioned: flows by ``year`` and ``reporter``, report
rows by ``reporter``. A merge first finds the partitions in which a row of
its batch wins, reading only keys and revisions, and then rewrites just
those. Merging the same batch twice changes nothing.

Replacing partitions is not atomic, so the new content is staged beside the
table first. A merge that was stopped while it replaced partitions is
finished by the next one, from the staged rows. A table has one writer at a
time.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.latest import latest_per_key
from tradelens.sinks.writers import read_table_if_exists, set_aside_path, write_table
from tradelens.sources import flow_records as feed
from tradelens.sources import trade_files as tf

# Partitions of the flows table: their number is bounded by calendar and countries.
FLOW_PARTITIONS = ("year", "reporter")


def _slices(rows: DataFrame, columns: list[str]) -> list[tuple]:
    """The partitions that rows fall into; years and reporter codes, bounded whatever the data volume."""
    return [tuple(r) for r in rows.select(*columns).distinct().collect()]


def _one_of(column: str, values: list) -> Column:
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def _in_slices(slices: list[tuple], columns: list[str]) -> Column:
    """True for rows in one of the partitions; a filter that prunes partitions at the scan."""
    if len(columns) == 1:
        return _one_of(columns[0], [value for value, in slices])
    below = defaultdict(list)
    for value, *rest in slices:
        below[value].append(tuple(rest))
    return reduce(or_, [_one_of(columns[0], [value]) & _in_slices(rest, columns[1:]) for value, rest in below.items()])


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions that ``rows`` fall into, so that a stop midway can be mended."""
    write_table(rows, f"{path}-staged")
    write_table(spark.range(1), f"{path}-pending")
    _put_staged_rows(spark, path, partition_by)


def finish_replacement(spark: SparkSession, path: str, partition_by: list[str]) -> None:
    """Complete a replacement that was stopped midway; do nothing if there is none."""
    pending = read_table_if_exists(spark, f"{path}-pending")
    if pending is not None and not pending.isEmpty():
        _put_staged_rows(spark, path, partition_by)


def _put_staged_rows(spark: SparkSession, path: str, partition_by: list[str]) -> None:
    staged = spark.read.parquet(f"{path}-staged")
    write_table(staged.hint("rebalance", *partition_by), path, partition_by)
    write_table(spark.range(0), f"{path}-pending")


def _newer(stored: DataFrame, batch: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The batch's rows that rank above every stored row of their key; equal rows count as stored."""
    rows = stored.select(*key, *order, F.lit(True).alias("_stored")).unionByName(
        batch.select(*key, *order, F.lit(False).alias("_stored")))
    return latest_per_key(rows, key, [*order, "_stored"]).filter(~F.col("_stored")).drop("_stored")


def merge_figures(spark: SparkSession, candidates: DataFrame, flows_path: str,
                  partition_by: tuple[str, ...] = FLOW_PARTITIONS) -> None:
    """Merge candidate figure rows (stored-flow columns) into the flows table.

    A figure is replaced only by a row that ranks higher (revision, then
    arrival, then record id); new figures are inserted; none is deleted.
    ``partition_by`` names the table's partition columns, all of them part
    of a figure's key.
    """
    columns = [*partition_by]
    finish_replacement(spark, flows_path, columns)
    rows = candidates.select(*feed.STORED_FLOW_COLUMNS)
    existing = read_table_if_exists(spark, flows_path, feed.STORED_FLOW_SCHEMA)
    if existing is not None:
        touched = _slices(rows, columns)
        if not touched:
            return
        stored = existing.filter(_in_slices(touched, columns)).select(*feed.STORED_FLOW_COLUMNS)
        changed = _slices(_newer(stored, rows, feed.FIGURE_KEY, feed.LATEST_ORDER), columns)
        if not changed:
            return
        rows = stored.unionByName(rows).filter(_in_slices(changed, columns))
    replace_partitions(spark, feed.current_stored_rows(rows), flows_path, columns)


def _write_batch_part(rows: DataFrame, path: str, batch_id: int | None) -> None:
    """Write a batch's own partition; batches without an id get one of their own, below 0."""
    part = -1 - (uuid4().int >> 66) if batch_id is None else batch_id
    write_table(rows.withColumn("batch_id", F.lit(part).cast("long")), path, partition_by=["batch_id"])


def merge_feed_batch(spark: SparkSession, records: DataFrame, flows_path: str,
                     quarantine_path: str | None = None, batch_id: int | None = None,
                     partition_by: tuple[str, ...] = FLOW_PARTITIONS) -> None:
    """Merge a batch of raw feed rows: accepted rows into flows, rejects aside.

    Rejects of a batch are written to their own ``batch_id`` partition of
    the quarantine, so a replayed batch replaces its rejects instead of
    adding them twice. Figures that count as 0 because their number is too
    large are listed beside the quarantine in the same way.
    """
    normalized = feed.normalize_records(records).persist()
    try:
        if quarantine_path is not None:
            _write_batch_part(feed.rejects_of(normalized).select(*feed.REJECT_COLUMNS), quarantine_path, batch_id)
            _write_batch_part(feed.oversized_of(normalized), set_aside_path(quarantine_path), batch_id)
        merge_figures(spark, feed.accepted_of(normalized), flows_path, partition_by)
    finally:
        normalized.unpersist()


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rejected feed rows over all batches, one per ``record_id``."""
    q = read_table_if_exists(spark, quarantine_path)
    if q is None:
        return spark.createDataFrame([], "record_id bigint, reason string, reporter string, flow string, "
                                         "hs_code string, value_text string, received_at timestamp")
    return q.select(*feed.REJECT_COLUMNS).dropDuplicates(["record_id"])


STORED_REPORT_COLUMNS = [*tf.REPORT_KEY, "file_id", "fetched_at", "series", "code", "year", "value"]


def merge_report_batch(spark: SparkSession, files: DataFrame, rows_path: str,
                       quarantine_path: str | None = None, batch_id: int | None = None,
                       y0: int = 2021, y1: int = 2024) -> None:
    """Merge a batch of downloads into the long report rows.

    A report is replaced only by a later download (ties: higher id), even
    when downloads arrive out of order. Each stored report has one row
    without a series that names its download, so a download without figures
    in ``y0..y1`` is remembered too. A reporter's reports are bounded by the
    country list and the product classification, so one partition each is
    fine enough, and the list of reports can be broadcast, which leaves the
    stored rows where they are. Valid files whose names tell no report are
    listed beside the quarantine.
    """
    finish_replacement(spark, rows_path, ["reporter"])
    inspected = tf.inspect_files(files).persist()
    try:
        if quarantine_path is not None:
            rejects = inspected.filter(F.col("reason").isNotNull()).select(*tf.REJECT_COLUMNS)
            _write_batch_part(rejects, quarantine_path, batch_id)
            _write_batch_part(tf.unreadable_names(inspected), set_aside_path(quarantine_path), batch_id)
        downloads = tf.latest_valid(inspected)
        stored = read_table_if_exists(spark, rows_path)
        if stored is not None:
            newer = _newer(stored.filter(F.col("series").isNull()), downloads, tf.REPORT_KEY, tf.DOWNLOAD_ORDER)
            downloads = downloads.join(F.broadcast(newer.select("file_id")), "file_id", "left_semi")
        changed = _slices(downloads, ["reporter"])
        if not changed:
            return
        names = downloads.select(*tf.REPORT_KEY, "file_id", "fetched_at")
        rows = tf.report_rows(downloads, y0, y1).select(*STORED_REPORT_COLUMNS)
        rows = rows.unionByName(names, allowMissingColumns=True)
        if stored is not None:
            others = stored.filter(_in_slices(changed, ["reporter"])).join(
                F.broadcast(names.select(*tf.REPORT_KEY)), tf.REPORT_KEY, "left_anti")
            rows = rows.unionByName(others.select(*STORED_REPORT_COLUMNS))
        replace_partitions(spark, rows, rows_path, ["reporter"])
    finally:
        inspected.unpersist()


def read_report_rows(spark: SparkSession, rows_path: str) -> DataFrame:
    """The stored long report rows in the columns of a parsed report."""
    return spark.read.parquet(rows_path).filter(F.col("series").isNotNull()).select(*tf.LONG_COLUMNS)
