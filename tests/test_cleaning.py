"""Feed cleaning: current revision, rejects, totals, value and code spellings.

All feed rows here are made up for the test.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from feed_rows import feed, row
from tradelens.sources import flow_records as fr


def test_highest_revision_then_latest_arrival_then_id(spark):
    rows = [
        row("AAA", "BBB", "M", "'07", 2024, 10, revision=1, received=0, record_id=1),
        row("AAA", "BBB", "M", "07", 2024, 20, revision=2, received=5, record_id=2),
        row("AAA", "BBB", "M", "7", 2024, 30, revision=1, received=9, record_id=3),
        # tie on revision and arrival: higher record id wins
        row("AAA", "BBB", "X", "08", 2024, 1, revision=2, received=3, record_id=10),
        row("AAA", "BBB", "X", "08", 2024, 2, revision=2, received=3, record_id=11),
        # exact resend counts once
        row("AAA", "BBB", "X", "09", 2024, 7, record_id=20),
        row("AAA", "BBB", "X", "09", 2024, 7, record_id=20),
    ]
    got = {(r.flow, r.code): (r.value, r.revision) for r in fr.clean_flow_records(feed(spark, rows)).collect()}
    assert got == {("M", "07"): (Decimal("20.000"), 2), ("X", "08"): (Decimal("2.000"), 2), ("X", "09"): (Decimal("7.000"), 1)}


def test_rejects_and_totals(spark):
    rows = [
        row("AAA", "BBB", None, "07", 2024, 5, record_id=1),
        row("AAA", "BBB", "Z", "07", 2024, 5, record_id=2),
        row("AAA", "BBB", "M", "123", 2024, 5, record_id=3),
        row("AAA", "BBB", "M", "", 2024, 5, record_id=4),
        row("AAA", "BBB", "M", None, 2024, 5, record_id=5),
        row("AAA", "BBB", "M", "'TOTAL", 2024, 5, record_id=6),
        row("AAA", "BBB", None, "TOTAL", 2024, 5, record_id=7),
        row("AAA", "BBB", "M", "070200", 2024, 5, record_id=8),
        row("AAA", "BBB", "M", None, 2024, 5, record_id=5),
    ]
    records = feed(spark, rows)
    rejects = {r.record_id: (r.reason, r.flow, r.hs_code) for r in fr.flow_record_rejects(records).collect()}
    assert rejects == {1: ("bad_flow", None, "07"), 2: ("bad_flow", "Z", "07"), 3: ("bad_code", "M", "123"),
                       4: ("bad_code", "M", ""), 5: ("bad_code", "M", None)}
    flows = fr.clean_flow_records(records).collect()
    assert [(r.code, r.chapter) for r in flows] == [("0702", "07")]


def test_countries_normalised(spark):
    rows = [row("aaa ", " bbb", " m", "01", 2024, 1)]
    r = fr.clean_flow_records(feed(spark, rows)).first()
    assert (r.reporter, r.partner, r.flow) == ("AAA", "BBB", "M")


def test_total_row_check_sums_chapters_and_headings(spark):
    rows = [
        row("AAA", "BBB", "M", "'TOTAL", 2024, 100, revision=1, received=0),
        row("AAA", "BBB", "M", "TOTAL", 2024, 120, revision=2, received=1),
        row("AAA", "BBB", "M", "07", 2024, 50),
        row("AAA", "BBB", "M", "0702", 2024, 30),
        row("AAA", "BBB", "X", "TOTAL", 2024, 9),
    ]
    records = feed(spark, rows)
    got = {r.flow: (r.reported_total, r.product_sum, r.difference)
           for r in fr.total_row_check(records).collect()}
    assert got == {"M": (Decimal(120), Decimal(80), Decimal(40)), "X": (Decimal(9), Decimal(0), Decimal(9))}


def test_value_parsing_and_code_lookup(spark):
    rows = [row("AAA", "BBB", "M", c, 2024, v) for c, v in [("'18", "1,234"), ("'89", "1e3"), (" 84", "n/a"), ("'8471", None)]]
    records = feed(spark, rows)
    values = {r.value_text: r.value for r in fr.value_parsing(records).collect()}
    assert values == {"1,234": 0, "1e3": 1000, "n/a": 0, None: 0}
    codes = {r.hs_code: (r.chapter, r.macro_sector, r.sector) for r in fr.classify_codes(records).collect()}
    assert codes["'18"] == ("18", "Other Industries", "Other Products")
    assert codes["'89"] == ("89", "High-Tech & Machinery", "Other Products")
    assert codes[" 84"][0] == "84" and codes["'8471"][0] == "84"
    assert records.filter(F.col("hs_code").isNull()).count() == 0
