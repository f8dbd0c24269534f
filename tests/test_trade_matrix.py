"""Trade matrices against plain versions and the equations that define them."""

import math
import os

import numpy as np
import pytest
from tradelens.operators.trade_matrix import reconciled_trade_matrix, trade_expectation
from tradelens.sources.flow_records import figures_with_estimates


def test_agreeing_sides_stay_as_they_are(spark):
    # Made up: every importer confirms its partner's exports.
    rows = [(a, b, f, 2024, "01", v) for x, y, v in (("A", "B", 5), ("B", "C", 7), ("A", "C", 2)) for a, b, f in ((x, y, "X"), (y, x, "M"))]
    got = reconciled_trade_matrix(spark.createDataFrame(rows, "reporter string, partner string, flow string, year int, chapter string, value int"))
    assert {(r.exporter, r.importer): round(r.value, 9) for r in got.collect()} == {("A", "B"): 5, ("B", "C"): 7, ("A", "C"): 2}
