"""Properties that hold for any feed (generated feeds are made up for the test)."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feed_rows import feed, row
from tradelens.operators import balance, structure
from tradelens.operators.panel import build_panel
from tradelens.sources.flow_records import clean_flow_records

CODES = ["01", "03", "27", "39", "40", "52", "72", "84", "85", "89", "18", "0702"]


def random_feed(seed, pairs=(("AAA", "BBB"), ("BBB", "AAA"), ("AAA", "CCC"))):
    rnd = random.Random(seed)
    rows = []
    for rep, par in pairs:
        for code in rnd.sample(CODES, 6):
            for year in (2021, 2022, 2023, 2024):
                for flow in ("M", "X"):
                    if rnd.random() < 0.8:
                        rows.append(row(rep, par, flow, code, year, rnd.choice([0, 1, 5, 50, 999, 1001, 12345])))
    return rows


@settings(max_examples=4, deadline=None)
@given(st.integers(0, 10_000))
def test_shares_hhi_and_sums(spark, seed):
    p = build_panel(clean_flow_records(feed(spark, random_feed(seed)))).cache()
    shares = structure.product_share(p).groupBy("reporter", "partner").agg(
        F.sum("import_share").alias("s"), F.count(F.lit(1)).alias("n"))
    totals = {(r.reporter, r.partner): r.imports for r in balance.trade_totals(p).collect()}
    for r in shares.collect():
        if totals[(r.reporter, r.partner)] > 0:
            assert r.s == pytest.approx(100.0)
    for h in structure.hhi(p).collect():
        if totals[(h.reporter, h.partner)] > 0:
            n = p.filter((F.col("reporter") == h.reporter) & (F.col("partner") == h.partner) & (F.col("year") == 2024)).count()
            assert 10000.0 / n - 1e-9 <= h.import_hhi <= 10000.0 + 1e-9
    sector_sum = balance.sector_totals(p).groupBy("reporter", "partner").agg(F.sum("imports").alias("m"))
    for r in sector_sum.collect():
        assert r.m == totals[(r.reporter, r.partner)]
    wf = balance.balance_waterfall(p).collect()
    for key in totals:
        steps = sorted((w for w in wf if (w.reporter, w.partner) == key), key=lambda w: w.step)
        assert steps[-1].macro_sector == "NET BALANCE"
        assert steps[-2].end_bn == pytest.approx(steps[-1].end_bn, abs=1e-9)
    p.unpersist()


def test_mirrored_pair_has_opposite_balance(spark):
    rows = []
    for code, m, x in (("01", 10, 4), ("84", 7, 90)):
        rows += [row("AAA", "BBB", "M", code, 2024, m), row("AAA", "BBB", "X", code, 2024, x),
                 row("BBB", "AAA", "X", code, 2024, m), row("BBB", "AAA", "M", code, 2024, x)]
    t = {(r.reporter, r.partner): r.balance for r in balance.trade_totals(build_panel(clean_flow_records(feed(spark, rows)))).collect()}
    assert t[("AAA", "BBB")] == -t[("BBB", "AAA")]


def test_adding_a_pair_changes_no_other_pair(spark):
    base = random_feed(7, pairs=(("AAA", "BBB"),))
    more = base + random_feed(8, pairs=(("CCC", "DDD"),))
    a = balance.sector_summary(build_panel(clean_flow_records(feed(spark, base))))
    b = balance.sector_summary(build_panel(clean_flow_records(feed(spark, more)))).filter(F.col("reporter") == "AAA")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partition_count_changes_nothing(spark):
    rows = random_feed(11)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = balance.sector_summary(build_panel(clean_flow_records(feed(spark, rows)))).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = balance.sector_summary(build_panel(clean_flow_records(feed(spark, rows)).repartition(7))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
