"""Chapter growth attached to panel rows equals the panel joined with its growth table."""

import os

import pytest

from frames import data_root
from tradelens.operators import growth
from tradelens.operators.panel import build_panel
from tradelens.sources.flow_records import clean_flow_records


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_window_growth_matches_join(spark, folder):
    records = spark.read.parquet(os.path.join(data_root(), folder, "flow_records.parquet"))
    panel = build_panel(clean_flow_records(records)).cache()
    joined = panel.join(growth.product_growth(panel), ["reporter", "partner", "chapter"], "left")
    attached = growth.with_product_growth(panel)
    assert attached.schema == joined.schema
    assert attached.count() == panel.count()
    assert attached.exceptAll(joined).count() == 0
    assert joined.exceptAll(attached).count() == 0
