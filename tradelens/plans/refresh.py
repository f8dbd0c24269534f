"""Keeping a stored panel current from new feed rows.

A batch of feed rows is first merged into the stored figures. Then only the
panel rows that it can have changed are computed again: those of its pairs
and chapters and, where it holds trade with the world, those of every pair
that compares with these world figures. Rows whose values did change are
put into the panel, rewriting only the reporters they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.panel import FIRST_YEAR, LAST_YEAR, PANEL_COLUMNS, WORLD_SERIES, build_panel
from tradelens.plans.jobs import clean_feed
from tradelens.sinks.merge import FLOW_PARTITIONS, finish_replacement, merge_feed_batch, replace_partitions
from tradelens.sinks.writers import write_table
from tradelens.sources.flow_records import STORED_FLOW_SCHEMA, WORLD, accepted_rows

PANEL_KEY = ["reporter", "partner", "chapter", "year"]
PANEL_VALUES = ["imports", "exports", *WORLD_SERIES]
PANEL_PARTITIONS = ["reporter"]
CHANGE_COLUMNS = [*PANEL_KEY, "change", "old_imports", "imports", "old_exports", "exports", "balance", *WORLD_SERIES]


def store_panel(spark: SparkSession, records: DataFrame, flows_path: str, quarantine_path: str, panel_path: str,
                y0: int = FIRST_YEAR, y1: int = LAST_YEAR, partition_by: tuple[str, ...] = FLOW_PARTITIONS) -> None:
    """Write the figures and the panel that later refreshes start from."""
    flows = clean_feed(spark, records, flows_path, quarantine_path, partition_by)
    panel = build_panel(flows, y0, y1).hint("rebalance", *PANEL_PARTITIONS)
    write_table(panel, panel_path, partition_by=PANEL_PARTITIONS, dynamic=False)


def figures_behind(flows: DataFrame, touched: DataFrame) -> DataFrame:
    """The figures that the panel rows depending on ``touched`` (reporter, partner, chapter) are made of."""
    pairs = touched.filter(F.col("partner") != WORLD).withColumn("_pair", F.lit(True))
    world = touched.filter(F.col("partner") == WORLD)
    as_reporter = world.select("reporter", "chapter", F.lit(True).alias("_as_reporter"))
    as_partner = world.select(F.col("reporter").alias("partner"), "chapter", F.lit(True).alias("_as_partner"))
    bilateral = (flows.filter(F.col("partner") != WORLD)
                 .join(pairs, ["reporter", "partner", "chapter"], "left")
                 .join(as_reporter, ["reporter", "chapter"], "left")
                 .join(as_partner, ["partner", "chapter"], "left")
                 .filter(F.coalesce("_pair", "_as_reporter", "_as_partner")))
    return bilateral.select(*flows.columns).unionByName(flows.filter(F.col("partner") == WORLD))


def refresh_panel(spark: SparkSession, batch: DataFrame, flows_path: str, panel_path: str, changes_path: str,
                  y0: int = FIRST_YEAR, y1: int = LAST_YEAR, partition_by: tuple[str, ...] = FLOW_PARTITIONS) -> DataFrame:
    """Bring the stored panel up to date with a batch of raw feed rows; return what changed.

    One row per panel row that is new or has another value than before,
    written to ``changes_path``; give each refresh a folder of its own. The
    same batch again changes nothing. A refresh that was stopped midway is
    completed by running its batch again: the panel rows to check follow
    from the batch, not from what the merge found new.
    """
    finish_replacement(spark, panel_path, PANEL_PARTITIONS)
    merge_feed_batch(spark, batch, flows_path, partition_by=partition_by)
    years = F.col("year").between(y0, y1)
    flows = spark.read.schema(STORED_FLOW_SCHEMA).parquet(flows_path).filter(years)
    touched = accepted_rows(batch).filter(years).select("reporter", "partner", "chapter").distinct()
    current = build_panel(figures_behind(flows, touched), y0, y1)
    stored = spark.read.schema(current.schema).parquet(panel_path).select(*PANEL_COLUMNS)
    before = stored.select(*PANEL_KEY, F.struct(*PANEL_VALUES).alias("_before"))
    compared = current.join(before, PANEL_KEY, "left").filter(~F.struct(*PANEL_VALUES).eqNullSafe(F.col("_before")))
    write_table(compared.select(
        *PANEL_COLUMNS, F.when(F.col("_before").isNull(), "new").otherwise("changed").alias("change"),
        F.col("_before.imports").alias("old_imports"), F.col("_before.exports").alias("old_exports")), changes_path)
    changes = spark.read.parquet(changes_path)
    # Country codes, bounded whatever the data volume.
    reporters = [row.reporter for row in changes.select("reporter").distinct().collect()]
    if reporters:
        kept = stored.filter(F.col("reporter").isin(reporters)).join(changes, PANEL_KEY, "left_anti")
        replace_partitions(spark, kept.unionByName(changes.select(*PANEL_COLUMNS)), panel_path, PANEL_PARTITIONS)
    return changes.select(*CHANGE_COLUMNS)
