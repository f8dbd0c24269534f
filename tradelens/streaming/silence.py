"""Alerts for countries that stop delivering figures.

Every feed row is a sign of life of its reporter. The stream keeps, per
reporter, the spans of time in which rows never lay further apart than the
quiet time: session windows, which Spark extends and joins as rows arrive.
The gaps between spans are the silences. No watermark is set, so a row that
comes very late still joins the spans around it and thereby takes back an
alert that it disproves. The state is one row per span, bounded by countries
and calendar, not by the number of rows.

The alerts table always holds the whole current list and is replaced after
every batch. A restarted query goes on from its checkpoint; a batch that is
repeated writes the same list again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.functions.codes import normalize_country
from tradelens.sinks.writers import write_table
from tradelens.sources.flow_records import FEED_SCHEMA
from tradelens.streaming.ingest import start_batches

QUIET_DAYS = 180


def active_spans(records: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Spans in which a reporter never paused for more than ``quiet_days`` days of 24 hours.

    Returns reporter, the first and last arrival of each span, and
    ``alert_at``, the quiet time after the last.
    """
    span = F.session_window("received_at", f"{24 * quiet_days} hours").alias("span")
    return records.groupBy(normalize_country(F.col("reporter")).alias("reporter"), span).agg(
        F.max("received_at").alias("last_seen")).select(
        "reporter", F.col("span.start").alias("first_seen"), "last_seen", F.col("span.end").alias("alert_at"))


def silences(spans: DataFrame) -> DataFrame:
    """One row per silence: when it began, when it was noticed, and when the reporter resumed, if ever.

    The latest arrival of any reporter is the clock: a silence that still
    lasts counts once the clock has passed its ``alert_at``.
    """
    resumed = F.lead("first_seen").over(Window.partitionBy("reporter").orderBy("first_seen"))
    # One window over all spans is fine: a country has at most two of them per year.
    clock = F.max("last_seen").over(Window.partitionBy(F.lit(0)))
    found = spans.select("reporter", F.col("last_seen").alias("silent_since"), "alert_at", resumed.alias("resumed_at"), clock.alias("clock"))
    return found.filter(F.coalesce("resumed_at", "clock") > F.col("alert_at")).drop("clock")


def start_silence_stream(spark: SparkSession, landing_path: str, alerts_path: str, checkpoint_location: str,
                         quiet_days: int = QUIET_DAYS, max_files_per_trigger: int = 1000,
                         available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Watch feed files landing in ``landing_path`` and keep the alerts table current."""
    stream = (spark.readStream.schema(FEED_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_path))

    def handle(spans: DataFrame, batch_id: int) -> None:
        write_table(silences(spans).coalesce(1), alerts_path)

    return start_batches(active_spans(stream, quiet_days), handle, checkpoint_location, available_now, interval, "complete")
