"""Mirror gaps against a brute-force pairing of declarations.

The feed rows are made up for the test, with world rows, one-sided
declarations and revised figures mixed in.
"""

import random
from decimal import Decimal

from feed_rows import feed, row
from tradelens.operators.panel import mirror_gap
from tradelens.sources.flow_records import FEED_SCHEMA, clean_flow_records, declared_figures


def brute_force(flows):
    out = {}
    for f in flows:
        if f.partner == "WLD":
            continue
        key = (f.reporter, f.partner) if f.flow == "M" else (f.partner, f.reporter)
        cell = out.setdefault((*key, f.chapter, f.year), [Decimal(0), Decimal(0), False, False])
        if f.flow == "M":
            cell[0] += f.value
            cell[2] = True
        else:
            cell[1] += f.value
            cell[3] = True
    return out


def test_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(300):
        rows.append(row(rnd.choice(["AAA", "BBB", "CCC"]), rnd.choice(["AAA", "BBB", "CCC", "WLD"]),
                        rnd.choice(["M", "X"]), rnd.choice(["01", "27", "2709", "84"]), rnd.choice([2022, 2023]),
                        rnd.randint(0, 900), revision=rnd.randint(1, 2), received=rnd.randint(0, 5)))
    flows = clean_flow_records(feed(spark, rows)).cache()
    expected = brute_force(flows.collect())
    got = {}
    for r in mirror_gap(flows).collect():
        got[(r.importer, r.exporter, r.chapter, r.year)] = [r.declared_imports, r.mirror_exports,
                                                           r.import_reported, r.export_reported]
        if not (r.import_reported and r.export_reported):
            assert r.gap is None and r.gap_share is None
            continue
        assert r.gap == r.declared_imports - r.mirror_exports
        both = float(r.declared_imports + r.mirror_exports)
        assert r.gap_share == (abs(float(r.gap)) / both * 100.0 if both > 0 else 0.0)
    assert got == expected


def test_estimates_are_not_declarations(spark):
    estimate = list(row("BBB", "AAA", "X", "27", 2023, 100))
    estimate[FEED_SCHEMA.names.index("is_mirror")] = True
    rows = declared_figures(feed(spark, [row("AAA", "BBB", "M", "27", 2023, 120), tuple(estimate)]))
    (got,) = mirror_gap(rows).collect()
    assert got.import_reported and not got.export_reported and got.gap is None and got.gap_share is None


def test_one_pair_by_hand(spark):
    rows = [
        row("AAA", "BBB", "M", "'27", 2023, 120),
        row("BBB", "AAA", "X", "2709", 2023, 100),
        row("BBB", "AAA", "X", "84", 2023, 40),
        row("AAA", "WLD", "M", "27", 2023, 999),
    ]
    got = {(r.chapter): r.asDict() for r in mirror_gap(clean_flow_records(feed(spark, rows))).collect()}
    assert got["27"]["declared_imports"] == Decimal("120.000")
    assert got["27"]["mirror_exports"] == Decimal("100.000")
    assert got["27"]["gap"] == Decimal("20.000")
    assert got["27"]["gap_share"] == 20 / 220 * 100.0
    assert got["84"]["import_reported"] is False and got["84"]["export_reported"] is True
    assert set(got) == {"27", "84"}
