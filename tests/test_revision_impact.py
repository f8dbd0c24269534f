"""Revision impact against a hand-worked expectation and a brute-force count.

The feed rows are made up for the test: a revised figure, a figure revised
twice with a resend of its first release, a lower-case reporter, a world
row, a TOTAL row and a rejected row.
"""

import random
from decimal import Decimal

from feed_rows import feed, row
from tradelens.sources.flow_records import revision_impact


def test_hand_worked_feed(spark):
    first = row("AAA", "BBB", "M", "'07", 2023, 100, revision=1, received=0, record_id=9001)
    rows = [
        first,
        first,  # exact resend of the first release
        row("AAA", "BBB", "M", "07", 2023, 130, revision=2, received=10),
        row("AAA", "BBB", "M", "7", 2023, 125, revision=3, received=20),
        row("aaa ", "BBB", "M", "84", 2023, 50, revision=1, received=5),
        row("AAA", "CCC", "M", "0702", 2023, 10, revision=1, received=1),
        row("AAA", "CCC", "M", "0702", 2023, 12, revision=2, received=2),
        row("AAA", "WLD", "M", "07", 2023, 999, revision=1),
        row("AAA", "WLD", "M", "07", 2023, 1999, revision=2),
        row("AAA", "BBB", "M", "TOTAL", 2023, 5000),
        row("AAA", "BBB", "?", "07", 2023, 7000),
    ]
    got = [r.asDict() for r in revision_impact(feed(spark, rows)).collect()]
    assert got == [{
        "reporter": "AAA", "flow": "M", "year": 2023,
        "first_release": Decimal("160.000"), "current": Decimal("187.000"), "change": Decimal("27.000"),
        "figures": 3, "revised_figures": 2,
    }]


def brute_force(rows):
    # Accepted bilateral product rows of a clean feed: every code is valid.
    best, first = {}, {}
    for r in rows:
        rid, rep, par, flow, code, _, year, text, rev, _, at = r
        if par == "WLD":
            continue
        key = (rep, par, flow, code, year)
        rank = (rev, at, rid)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, Decimal(text))
        if key not in first or rank < first[key][0]:
            first[key] = (rank, Decimal(text))
    out = {}
    for key in best:
        agg = out.setdefault((key[0], key[2], key[4]), [Decimal(0), Decimal(0), 0, 0])
        agg[0] += first[key][1]
        agg[1] += best[key][1]
        agg[2] += 1
        agg[3] += first[key][0] != best[key][0]
    return {k: (v[0], v[1], v[1] - v[0], v[2], v[3]) for k, v in out.items()}


def test_random_feeds_match_brute_force(spark):
    for seed in (7, 8):
        rnd = random.Random(seed)
        rows = []
        for _ in range(400):
            r = row(rnd.choice(["AAA", "BBB"]), rnd.choice(["BBB", "CCC", "WLD"]), rnd.choice(["M", "X"]),
                    rnd.choice(["01", "27", "84", "8471"]), rnd.choice([2022, 2023]), rnd.randint(0, 500),
                    revision=rnd.randint(1, 3), received=rnd.randint(0, 3))
            rows.extend([r] * rnd.randint(1, 2))
        got = {(r.reporter, r.flow, r.year): (r.first_release, r.current, r.change, r.figures, r.revised_figures)
               for r in revision_impact(feed(spark, rows).repartition(5)).collect()}
        assert got == brute_force(rows)
