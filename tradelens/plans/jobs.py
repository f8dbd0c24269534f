"""Batch jobs that write tables.

Each job reads the input tables of a data folder, writes its results below
the shared work folder (``spark.checkpoint.dir``) and returns the main result
read back from storage. Reading back cuts the lineage: later steps start
from the written table, not from a recomputation of the feed.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradelens.operators import balance, growth, ranking, reports, structure
from tradelens.operators import panel as panel_ops
from tradelens.operators.catalogue import product_catalogue, with_chapter_labels
from tradelens.operators.panel import FIRST_YEAR, LAST_YEAR, PANEL_COLUMNS
from tradelens.plans import feed as feed_plans
from tradelens.sinks.writers import (
    dataset_root,
    read_summary_csv,
    run_concurrently,
    set_aside_path,
    write_report_bundle,
    write_summary_csv,
    write_table,
    write_tables,
)
from tradelens.sources import flow_records as feed
from tradelens.sources.tables import small_read_session

FLOWS_TABLE = "flows"
QUARANTINE_TABLE = "flow_quarantine"
PANEL_TABLE = "panel"


def clean_feed(spark: SparkSession, records: DataFrame, flows_path: str, quarantine_path: str,
               partition_by: tuple[str, ...] = ("year",)) -> DataFrame:
    """Write current figures, the quarantine and the figures whose number is too large.

    The tables are written by concurrent jobs. A rerun replaces them whole.
    Returns the flows table read back.
    """
    flows = feed.current_stored_rows(feed.accepted_rows(records)).hint("rebalance", *partition_by)
    run_concurrently([
        lambda: write_table(flows, flows_path, partition_by=[*partition_by], dynamic=False),
        lambda: write_table(feed.flow_record_rejects(records).select(*feed.REJECT_COLUMNS), quarantine_path),
        lambda: write_table(feed.oversized_values(records), set_aside_path(quarantine_path)),
    ])
    return spark.read.parquet(flows_path).select(*feed.STORED_FLOW_COLUMNS)


def clean_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed of ``data_dir`` into the flows table; return its figures."""
    root = dataset_root(spark, data_dir, "clean_flow_records")
    flows = clean_feed(
        spark, feed_plans.read_feed(small_read_session(spark), data_dir),
        os.path.join(root, FLOWS_TABLE), os.path.join(root, QUARANTINE_TABLE),
    )
    return flows.select(*feed.FLOW_COLUMNS)


def flow_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every release of each figure with the span in which it was current; return it read back."""
    path = os.path.join(dataset_root(spark, data_dir, "flow_history"), "flow_history")
    history = feed.flow_history(feed_plans.read_feed(small_read_session(spark), data_dir))
    write_table(history.hint("rebalance", "year"), path, partition_by=["year"], dynamic=False)
    return spark.read.parquet(path).select(*feed.HISTORY_COLUMNS)


def write_panel(spark: SparkSession, flows: DataFrame, path: str, y0: int = FIRST_YEAR, y1: int = LAST_YEAR) -> DataFrame:
    """Write the panel, partitioned by year, and return it read back."""
    write_table(panel_ops.build_panel(flows, y0, y1), path, partition_by=["year"], dynamic=False)
    return spark.read.parquet(path).select(*PANEL_COLUMNS)


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the panel of every pair from the feed of ``data_dir``."""
    root = dataset_root(spark, data_dir, "build_panel")
    return write_panel(spark, feed_plans.current_flows(spark, data_dir), os.path.join(root, PANEL_TABLE))


SECTOR_SUMMARY_SCHEMA = T.StructType([
    T.StructField("reporter", T.StringType()),
    T.StructField("partner", T.StringType()),
    T.StructField("Sector", T.StringType()),
    T.StructField("Import_CAGR", T.DoubleType()),
    T.StructField("Export_CAGR", T.DoubleType()),
    T.StructField(f"Import_{LAST_YEAR}", T.DecimalType(38, 3)),
    T.StructField(f"Export_{LAST_YEAR}", T.DecimalType(38, 3)),
    T.StructField(f"Balance_{LAST_YEAR}", T.DecimalType(38, 3)),
])


def sector_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sector growth summary of every pair as headed CSV; read it back."""
    path = os.path.join(dataset_root(spark, data_dir, "sector_summary_csv"), "sector_summary_csv")
    write_summary_csv(feed_plans.sector_summary_rows(spark, data_dir), path)
    return read_summary_csv(spark, path, SECTOR_SUMMARY_SCHEMA)


MANIFEST_SCHEMA = "table string, path string, rows bigint"


def _manifest(spark: SparkSession, written: dict[str, tuple[str, T.StructType, int]]) -> DataFrame:
    """One row per written table: its name, folder and row count.

    The counts were observed while the tables were written, so building
    the list reads nothing back.
    """
    rows = [(name, path, count) for name, (path, _, count) in written.items()]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def report_bundle_tables(panel: DataFrame, products: DataFrame, y0: int = FIRST_YEAR, y1: int = LAST_YEAR) -> dict[str, DataFrame]:
    """The five report tables of the descriptive analysis.

    Full panel with per-chapter growth, sector analysis, top imports, top
    balances and the dependency index. Tables of chapters carry the label
    that ``products``, the product catalogue, has for each.
    """
    return {
        "full_data": with_chapter_labels(growth.with_product_growth(panel, y0, y1), products),
        "sector_analysis": balance.sector_summary(panel, y0, y1),
        "top10_imports": with_chapter_labels(ranking.top_import_products(panel, y1), products),
        "top10_surplus": with_chapter_labels(ranking.top_surplus_products(panel, y1), products),
        "dependency_index": balance.dependency_index(panel, y1),
    }


@dataclass(frozen=True)
class ReportInputs:
    """Stored tables that all report jobs start from: the panel and the product catalogue."""

    panel: DataFrame
    products: DataFrame


def report_inputs(spark: SparkSession, data_dir: str, job: str = "report_inputs") -> ReportInputs:
    """Clean the feed of ``data_dir`` and write the panel and the product catalogue.

    Pass the result to several report jobs, and the feed is read only here.
    """
    root = dataset_root(spark, data_dir, job)
    flows = clean_feed(
        spark, feed_plans.read_feed(small_read_session(spark), data_dir),
        os.path.join(root, FLOWS_TABLE), os.path.join(root, QUARANTINE_TABLE),
    )
    products = os.path.join(root, "products")
    panel, _ = run_concurrently([lambda: write_panel(spark, flows, os.path.join(root, PANEL_TABLE)),
                                 lambda: write_table(product_catalogue(flows), products)])
    return ReportInputs(panel, spark.read.parquet(products))


def report_bundle(spark: SparkSession, data_dir: str, inputs: ReportInputs | None = None) -> DataFrame:
    """Write the five report tables per reporter to one folder; list them.

    Without ``inputs`` they are built from the feed first.
    """
    inputs = inputs or report_inputs(spark, data_dir, "report_bundle")
    path = os.path.join(dataset_root(spark, data_dir, "report_bundle"), "report_bundle")
    return _manifest(spark, write_report_bundle(report_bundle_tables(inputs.panel, inputs.products), path))


def descriptive_report(spark: SparkSession, data_dir: str, inputs: ReportInputs | None = None) -> DataFrame:
    """The descriptive analysis of every pair, written as report tables.

    Starts from ``inputs``, or else from the feed. Writes every summary and
    ranking (yearly totals, sector balances, trends, the balance matrix,
    top products, composition, dependency, coverage, the scoreboard and the
    dashboard series) plus the five-table report bundle. Returns the list of
    written tables with their row counts.
    """
    inputs = inputs or report_inputs(spark, data_dir, "descriptive_report")
    panel, products = inputs.panel, inputs.products
    root = dataset_root(spark, data_dir, "descriptive_report")
    out = os.path.join(root, "descriptive_report")
    tables = {
        "trade_totals": balance.trade_totals(panel),
        "yearly_summary": balance.yearly_summary(panel),
        "sector_summary": balance.sector_summary(panel),
        "worst_sectors": balance.worst_sectors(panel),
        "sector_trend": balance.sector_trend(panel),
        "balance_year_matrix": balance.balance_year_matrix(panel),
        "top_import_products": ranking.top_import_products(panel),
        "top_surplus_products": ranking.top_surplus_products(panel),
        "coverage_ranking": balance.coverage_ranking(panel),
        "yoy_growth": growth.yoy_growth(panel),
        "import_composition_tree": structure.composition_tree(panel, "imports"),
        "export_composition_tree": structure.composition_tree(panel, "exports"),
        "dependency_index": balance.dependency_index(panel),
        "sector_deep_dive": balance.sector_deep_dive(panel),
        "import_composition": structure.sector_composition(panel, "imports"),
        "split_by_sign": balance.split_by_sign(panel),
        "surplus_deficit_summary": balance.surplus_deficit_summary(panel),
        "scoreboard": reports.scoreboard(panel),
        "dashboard_series": reports.dashboard_series(panel),
    }
    written = write_tables(tables, out)
    written.update(write_report_bundle(report_bundle_tables(panel, products), os.path.join(out, "bundle")))
    return _manifest(spark, written)


def index_report(spark: SparkSession, data_dir: str, inputs: ReportInputs | None = None) -> DataFrame:
    """Growth, concentration and comparative advantage indices of every pair.

    Starts from ``inputs``, or else from the feed. Writes total and sector CAGR, the competitiveness matrix, HHI, RCA and
    strong RCA, the balance waterfall, the opportunity gap, top export
    shares, the key findings with their display text, and the sector
    summary as headed CSV. Returns the list of written tables.
    """
    panel = (inputs or report_inputs(spark, data_dir, "index_report")).panel
    root = dataset_root(spark, data_dir, "index_report")
    out = os.path.join(root, "index_report")
    findings = reports.key_findings(panel)
    tables = {
        "total_cagr": growth.total_cagr(panel),
        "sector_cagr": growth.sector_cagr(panel),
        "competitiveness_matrix": growth.competitiveness_matrix(panel),
        "hhi": structure.hhi(panel),
        "product_share": structure.product_share(panel),
        "rca": structure.rca(panel),
        "strong_rca": structure.strong_rca(panel),
        "balance_waterfall": balance.balance_waterfall(panel),
        "opportunity_gap": balance.opportunity_gap(panel),
        "top_export_share": ranking.top_share_products(panel, "exports"),
        "top_import_share": ranking.top_share_products(panel, "imports"),
        "key_findings": findings,
        "formatted_key_findings": reports.formatted_key_findings(findings),
        "sector_breakdown_text": reports.sector_breakdown_text(panel),
    }
    csv_path = os.path.join(out, "sector_summary_csv")
    summary = reports.sector_summary_file(panel)
    tables["sector_summary_csv"] = summary
    written = write_tables(tables, out, formats={"sector_summary_csv": "csv"})
    return _manifest(spark, written)
