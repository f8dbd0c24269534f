"""Continuous ingestion of the statistics feed and of downloaded reports.

Both sources arrive as Parquet files in a landing folder. A Structured
Streaming query picks up new files in arrival order and hands each
micro-batch to ``foreachBatch``, which merges it into the stored tables
(``tradelens.sinks.merge``). Neither stream needs a watermark: a figure's
current row is decided by its revision and arrival time, not by event time,
so late rows are merged like any other and never dropped.

Recovery: the query's checkpoint records which files each batch read. After
a stop or a lost executor, a restarted query replays at most the unfinished
batch; every merge is idempotent, so a replay neither loses nor doubles a
figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradelens.sinks.merge import FLOW_PARTITIONS, merge_feed_batch, merge_report_batch
from tradelens.sources.flow_records import FEED_SCHEMA
from tradelens.sources.trade_files import FILES_SCHEMA


def start_batches(stream: DataFrame, handler, checkpoint_location: str, available_now: bool,
           interval: str, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_feed_stream(spark: SparkSession, landing_path: str, flows_path: str, quarantine_path: str,
                      checkpoint_location: str, max_files_per_trigger: int = 1000,
                      available_now: bool = True, interval: str = "1 minute",
                      partition_by: tuple[str, ...] = FLOW_PARTITIONS) -> StreamingQuery:
    """Merge feed files landing in ``landing_path`` into the flows table.

    With ``available_now`` the query processes what has landed, in batches
    of ``max_files_per_trigger`` files (oldest first), and stops; otherwise
    it keeps running on a processing-time trigger.
    """
    stream = (spark.readStream.schema(FEED_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_feed_batch(batch.sparkSession, batch, flows_path, quarantine_path, batch_id, partition_by)

    return start_batches(stream, handle, checkpoint_location, available_now, interval)


def start_report_stream(spark: SparkSession, landing_path: str, rows_path: str,
                        quarantine_path: str, checkpoint_location: str, max_files_per_trigger: int = 1000,
                        available_now: bool = True, interval: str = "1 minute",
                        y0: int = 2021, y1: int = 2024) -> StreamingQuery:
    """Validate downloads landing in ``landing_path`` and merge the latest ones."""
    stream = (spark.readStream.schema(FILES_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_report_batch(batch.sparkSession, batch, rows_path, quarantine_path, batch_id, y0, y1)

    return start_batches(stream, handle, checkpoint_location, available_now, interval)
