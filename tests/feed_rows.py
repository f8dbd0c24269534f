"""Build small feed tables for tests."""

from __future__ import annotations

import datetime as dt
import itertools

from tradelens.sources.flow_records import FEED_SCHEMA

_ids = itertools.count(1)
BASE = dt.datetime(2025, 3, 1, 12, 0, 0)


def row(reporter, partner, flow, code, year, value, revision=1, label=None, received=0, record_id=None):
    """One feed row; ``received`` is minutes after a fixed base time."""
    rid = record_id if record_id is not None else next(_ids)
    text = value if isinstance(value, str) or value is None else str(value)
    return (rid, reporter, partner, flow, code, label, year, text, revision, False,
            BASE + dt.timedelta(minutes=received))


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def pair_rows(reporter, partner, imports: dict, exports: dict, years=(2021, 2024)):
    """Feed rows for one pair from ``{code: (value_y0, value_y1)}`` maps."""
    out = []
    for flow, values in (("M", imports), ("X", exports)):
        for code, pair in values.items():
            for year, v in zip(years, pair):
                out.append(row(reporter, partner, flow, code, year, v))
    return out
