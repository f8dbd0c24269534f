"""Physical plans: no Python in the analyses, no single-partition steps,
column pruning and filter pushdown at the feed scan."""

import os

import pytest

from feed_rows import feed as feed_of
from feed_rows import row
from frames import data_root
from tradelens.operators.panel import build_panel
from tradelens.plans import feed
from tradelens.sources.flow_records import STORED_FLOW_SCHEMA, accepted_rows, current_stored_rows, flow_record_rejects, oversized_values


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["sector_cagr", "key_findings", "rca", "dashboard_series", "balance_waterfall",
                                  "top_share_products", "composition_tree", "formatted_key_findings", "sector_breakdown_text", "sector_table_with_total"])
def test_analysis_plans_stay_in_the_jvm_and_partitioned(spark, name):
    df = getattr(feed, name)(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert node not in text, f"{name} plan has {node}"


def test_feed_scan_reads_only_needed_columns(spark):
    df = feed.sector_cagr(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scan, text
    for unused in ("is_mirror", "hs_label"):
        assert all(unused not in line for line in scan)


def test_world_series_are_computed_only_where_read(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    assert "Window" not in plan_text(feed.sector_cagr(spark, data_dir))
    assert "Window" in plan_text(feed.rca(spark, data_dir))


def test_code_spellings_are_read_without_replacing_patterns(spark):
    codes = ["' 0\t7\n", "0\v7\f\r", "'7", "x7"]
    rejects = flow_record_rejects(feed_of(spark, [row("AAA", "BBB", "M", code, 2023, 1) for code in codes]))
    assert [r.hs_code for r in rejects.collect()] == ["x7"]
    assert "regexp_replace" not in plan_text(rejects)


def test_stored_figures_are_grouped_by_product_first(spark):
    text = plan_text(current_stored_rows(accepted_rows(feed_of(spark, [row("AAA", "BBB", "M", "07", 2023, 1)]))))
    assert "SortAggregate(key=[code#" in text


def test_short_numbers_are_not_parsed_to_find_too_large_ones(spark):
    values = ["99999999999999999", " 5 ", "1e3", "Export", None, "100000000000000000", " 1e17", "-1E+30"]
    found = oversized_values(feed_of(spark, [row("AAA", "BBB", "M", "07", 2023, value) for value in values]))
    assert sorted(r.value_text for r in found.collect()) == [" 1e17", "-1E+30", "100000000000000000"]
    assert "length(value_text" in plan_text(found)


def test_panel_figures_are_dealt_out_before_they_are_summed(spark):
    text = plan_text(build_panel(spark.createDataFrame([], STORED_FLOW_SCHEMA)))
    assert text.rindex("Exchange hashpartitioning(") > text.rindex("partial_sum(")
