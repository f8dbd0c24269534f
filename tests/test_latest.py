"""Latest row per key against a brute-force choice in Python.

The rows are made up for the test: repeated copies, ties on the first
ordering column, a key that holds most of the rows, and NULL payloads.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from tradelens.operators.latest import latest_per_key, latest_whole_rows

SCHEMA = "k1 string, k2 int, rev int, at timestamp, rid long, payload string"


def made_up_rows(seed):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for rid in range(300):
        # Key ("hot", 0) holds most rows; the rest spread over a few keys.
        key = ("hot", 0) if rnd.random() < 0.6 else (rnd.choice(["a", "b", None]), rnd.randint(0, 3))
        row = (*key, rnd.randint(0, 3), base + dt.timedelta(minutes=rnd.randint(0, 5)), rid,
               rnd.choice(["x", "y", None]))
        # Copies share every column, record id included.
        rows.extend([row] * rnd.randint(1, 4))
    return rows


def brute_force(rows):
    best = {}
    for r in rows:
        key = (r[0], r[1])
        if key not in best or (r[2], r[3], r[4]) > (best[key][2], best[key][3], best[key][4]):
            best[key] = r
    return sorted(best.values(), key=repr)


def test_matches_brute_force(spark):
    for seed in (1, 2, 3):
        rows = made_up_rows(seed)
        df = spark.createDataFrame(rows, SCHEMA).repartition(7)
        got = latest_per_key(df, ["k1", "k2"], ["rev", "at", "rid"])
        assert got.columns == ["k1", "k2", "rev", "at", "rid", "payload"]
        assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force(rows)


def test_combines_before_the_shuffle(spark):
    df = spark.createDataFrame(made_up_rows(4), SCHEMA)
    plan = latest_per_key(df, ["k1", "k2"], ["rev", "at", "rid"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan


def test_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert latest_per_key(df, ["k1"], ["rev"]).filter(F.col("k1").isNotNull()).count() == 0


def test_whole_rows_carry_the_order_once(spark):
    rows = made_up_rows(5)
    got = latest_whole_rows(spark.createDataFrame(rows, SCHEMA).repartition(7), ["k1", "k2"], ["rev", "at", "rid"])
    assert got.columns == ["k1", "k2", "rev", "at", "rid", "payload"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force(rows)
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("partial_max(") == 1 and "max_by" not in plan
