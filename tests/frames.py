"""Helpers to compare Spark results with reference rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("flow_records", "countries", "trade_files", "lineitem", "orders", "customer", "supplier", "nation", "region")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the Parquet tables of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        return ("f", v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return ("t", v.replace(tzinfo=None))
    return ("o", v)


def _key(row):
    return tuple((0, "") if v is None else (1, str(v[1]) if v[0] != "f" else f"{v[1]:.6e}") for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" or b[0] == "f":
        x, y = float(a[1]), float(b[1])
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return a[1] == b[1]


def assert_rows_match(spark_df, sql: str, data_dir: str, rel: float = 1e-9, key: list[str] | None = None) -> int:
    """Compare a Spark DataFrame with the rows of reference SQL.

    Columns are compared by name; rows are matched after sorting by the key
    columns (all non-double columns when no key is given). Doubles agree to
    a relative tolerance, everything else exactly. Returns the row count.
    """
    cols, ref = duck_rows(sql, data_dir)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(ref), f"row counts differ: {len(got)} vs {len(ref)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def prep(rows):
        out = [tuple(None if v is None else _norm(v) for v in r) for r in rows]
        return sorted(out, key=lambda r: _key([r[i] for i in idx]))

    g, r = prep(got), prep(ref)
    for a, b in zip(g, r):
        for i, c in enumerate(cols):
            assert _close(a[i], b[i], rel), f"column {c}: {a} vs {b}"
    return len(got)
