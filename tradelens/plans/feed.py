"""Analyses of the statistics feed, from the raw table to each result.

Each function takes a session and a data folder holding ``flow_records``
(and ``countries``), and returns a lazy DataFrame: read the feed, keep the
current figures, build the panel, then the analysis. Catalyst sees the
whole plan, prunes the feed's unused columns at the scan and reuses shared
exchanges.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import anomalies, balance, catalogue, code_proposals, complexity, growth, mirror, ranking, reports, structure, trade_matrix
from tradelens.operators import panel as panel_ops
from tradelens.operators.panel import FIRST_YEAR, LAST_YEAR
from tradelens.sources import flow_records as feed
from tradelens.sources.tables import read_table


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_records")


def current_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current figures of the feed in ``data_dir`` (with ``record_id``)."""
    return feed.clean_flow_records(read_feed(spark, data_dir))


def load_panel(spark: SparkSession, data_dir: str, y0: int = FIRST_YEAR, y1: int = LAST_YEAR, world: bool = False) -> DataFrame:
    """The analysis panel of every pair, built from the feed; with world series only if asked."""
    return panel_ops.build_panel(current_flows(spark, data_dir), y0, y1, world)


# Feed cleaning and lookups.

def flow_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.flow_record_rejects(read_feed(spark, data_dir)).select(*feed.REJECT_COLUMNS)


def value_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.value_parsing(read_feed(spark, data_dir))


def classify_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.classify_codes(read_feed(spark, data_dir))


def total_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.total_row_check(read_feed(spark, data_dir))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.revision_impact(read_feed(spark, data_dir))


def bilateral_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.bilateral_alignment(current_flows(spark, data_dir))


def mirror_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.mirror_gap(feed.declared_figures(read_feed(spark, data_dir)))


def mirror_filled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return mirror.mirror_filled_flows(feed.figures_with_estimates(read_feed(spark, data_dir)))


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.product_catalogue(current_flows(spark, data_dir))


def missing_code_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_proposals.missing_code_proposals(read_feed(spark, data_dir), product_catalogue(spark, data_dir))


def unusual_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.unusual_figures(current_flows(spark, data_dir))


AS_OF_DATES = (date(2023, 1, 1), date(2024, 1, 1), date(2025, 1, 1), date(2026, 1, 1))


def panel_as_of(spark: SparkSession, data_dir: str, dates: tuple[date, ...] = AS_OF_DATES) -> DataFrame:
    """The panel as it was known at the start of each of ``dates``."""
    return panel_ops.build_panel(feed.figures_as_of(read_feed(spark, data_dir), [*dates]), by=("as_of",))


def reconciled_trade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_matrix.reconciled_trade_matrix(mirror_filled_flows(spark, data_dir))


def trade_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_matrix.trade_expectation(mirror_filled_flows(spark, data_dir), read_table(spark, data_dir, "countries"))


# What countries are good at.

def country_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return complexity.country_exports(mirror_filled_flows(spark, data_dir))


def product_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    return complexity.product_proximity(complexity.advantages(country_exports(spark, data_dir)))


def economic_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    return complexity.economic_complexity(complexity.advantages(country_exports(spark, data_dir)))


def diversification_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return complexity.diversification_options(country_exports(spark, data_dir))


def world_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.world_series(current_flows(spark, data_dir))


def pair_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pair_names(current_flows(spark, data_dir), read_table(spark, data_dir, "countries"))


# Panel analyses.

def sector_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.sector_cagr(load_panel(spark, data_dir))


def total_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.total_cagr(load_panel(spark, data_dir))


def balance_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.balance_outlook(load_panel(spark, data_dir))


def product_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.product_growth(load_panel(spark, data_dir))


def competitiveness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.competitiveness_matrix(load_panel(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.yoy_growth(load_panel(spark, data_dir))


def distinct_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.distinct_sectors(load_panel(spark, data_dir))


def trade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.trade_totals(load_panel(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.yearly_summary(load_panel(spark, data_dir))


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.sector_summary(load_panel(spark, data_dir))


def sector_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.sector_trend(load_panel(spark, data_dir))


def balance_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.balance_year_matrix(load_panel(spark, data_dir))


def dependency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.dependency_index(load_panel(spark, data_dir))


def opportunity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.opportunity_gap(load_panel(spark, data_dir))


def coverage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.coverage_ranking(load_panel(spark, data_dir))


def split_by_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.split_by_sign(load_panel(spark, data_dir))


def surplus_deficit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.surplus_deficit_summary(load_panel(spark, data_dir))


def worst_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.worst_sectors(load_panel(spark, data_dir))


def balance_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.balance_waterfall(load_panel(spark, data_dir))


def sector_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.sector_deep_dive(load_panel(spark, data_dir))


def sector_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.sector_products(load_panel(spark, data_dir))


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.product_coverage(load_panel(spark, data_dir))


def material_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.material_products(load_panel(spark, data_dir))


def product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.product_share(load_panel(spark, data_dir))


def hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.hhi(load_panel(spark, data_dir))


def rca(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.rca(load_panel(spark, data_dir, world=True))


def strong_rca(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.strong_rca(load_panel(spark, data_dir, world=True))


def composition_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.composition_tree(load_panel(spark, data_dir))


def sector_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.sector_composition(load_panel(spark, data_dir))


def top_import_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_import_products(load_panel(spark, data_dir))


def top_surplus_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_surplus_products(load_panel(spark, data_dir))


def top_share_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_share_products(load_panel(spark, data_dir))


def scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.scoreboard(load_panel(spark, data_dir))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.key_findings(load_panel(spark, data_dir, world=True))


def formatted_key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.formatted_key_findings(reports.key_findings(load_panel(spark, data_dir, world=True)))


def product_highlights_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_highlights_text(load_panel(spark, data_dir), product_catalogue(spark, data_dir))


def sector_breakdown_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sector_breakdown_text(load_panel(spark, data_dir))


def sector_table_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sector_table_with_total(load_panel(spark, data_dir))


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_series(load_panel(spark, data_dir))


def sector_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector growth summary under the column names of the published file."""
    return reports.sector_summary_file(load_panel(spark, data_dir))
