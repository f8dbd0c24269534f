"""Export potential, feed against report files, and product labels, on small made-up figures."""

from decimal import Decimal

from feed_rows import feed, row
from tradelens.operators.catalogue import product_catalogue
from tradelens.operators.panel import build_panel
from tradelens.operators.report_files import export_potential, feed_file_reconciliation
from tradelens.plans.jobs import report_bundle_tables
from tradelens.sources.flow_records import clean_flow_records

LONG = "reporter string, partner string, series string, code string, year int, value decimal(38,3), file_id long"


def report_rows(spark, rows):
    return spark.createDataFrame([("AAA", partner, series, code, 2024, Decimal(value), 1) for partner, series, code, value in rows], LONG)


def test_potential_is_bounded_by_supply_and_demand(spark):
    rows = [("BBB", series, code, v) for code, values in {"1": (10, 100, 40), "27": (5, 20, 500), "84": (9, 3, 4), "85": (0, 30, 30)}.items()
            for series, v in zip(("exports", "reporter_world_exports", "partner_world_imports"), values)]
    rows += [("CCC", "imports", "01", 5), ("CCC", "partner_world_exports", "01", 5)]
    got = [(r.partner, r["rank"], r.chapter, r.potential) for r in export_potential(report_rows(spark, rows)).orderBy("rank").collect()]
    assert got == [("BBB", 1, "01", 30), ("BBB", 2, "85", 30), ("BBB", 3, "27", 15), ("BBB", 4, "84", -6)]


def test_reconciliation_marks_differences_and_missing_sides(spark):
    flows = clean_flow_records(feed(spark, [
        row("AAA", "BBB", "M", "01", 2024, 7), row("AAA", "BBB", "X", "0102", 2024, 4), row("AAA", "BBB", "X", "01", 2024, 1),
        row("AAA", "CCC", "M", "27", 2024, "n/a"), row("AAA", "WLD", "X", "01", 2024, 90), row("AAA", "WLD", "X", "99", 2024, 8),
        row("AAA", "BBB", "M", "01", 2019, 7),
    ]))
    files = report_rows(spark, [("BBB", "imports", "1", 5), ("BBB", "reporter_world_imports", "1", 50), ("DDD", "exports", "01", 3),
                                ("DDD", "reporter_world_exports", "01", 80), ("WLD", "exports", "01", 1)])
    rows = feed_file_reconciliation(flows, files).collect()
    got = {(r.partner, r.chapter, r.year): tuple(r)[4:] for r in rows}
    assert len(rows) == len(got) and got == {
        ("BBB", "01", 2024): (7, 5, 2, 5, None, None, 90, None, None, "both"),
        ("CCC", "27", 2024): (0, None, None, None, None, None, None, None, None, "feed"),
        ("DDD", "01", 2024): (None, None, None, None, 3, None, 90, 80, 10, "file"),
    }


def test_report_tables_carry_product_labels(spark):
    flows = clean_flow_records(feed(spark, [
        row("AAA", "BBB", "M", "01", 2024, 7, label="Live  animals"), row("AAA", "CCC", "M", "01", 2023, 7, label="LIVE ANIMALS"),
        row("AAA", "CCC", "X", "01", 2023, 7, label="Live animals"), row("AAA", "BBB", "X", "8471", 2024, 9, label="Computers"),
    ]))
    tables = report_bundle_tables(build_panel(flows), product_catalogue(flows))
    for name in ("full_data", "top10_imports", "top10_surplus"):
        labels = {(r.chapter, r.label) for r in tables[name].collect() if r.partner == "BBB"}
        assert labels == {("01", "Live animals"), ("84", None)}, name
