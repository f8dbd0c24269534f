"""Panel analyses on small hand-made feeds (all figures made up for the test,
except the published study figures in the golden test)."""

from decimal import Decimal

import pytest

from feed_rows import feed, pair_rows, row
from tradelens.operators import balance, growth, ranking, structure
from tradelens.operators.panel import bilateral_alignment, build_panel, world_series
from tradelens.sources.flow_records import clean_flow_records


def panel_of(spark, rows, y0=2021, y1=2024):
    return build_panel(clean_flow_records(feed(spark, rows)), y0, y1)


def by(rows, *keys):
    return {tuple(getattr(r, k) for k in keys) if len(keys) > 1 else getattr(r, keys[0]): r for r in rows}


def test_golden_energy_and_plastics(spark):
    # Published figures of the study's reporter and partner for chapters 27, 39 and 40.
    rows = pair_rows("MAR", "TUR",
                     imports={"'27": (33541, 259438), "'39": (163157, 270261), "'40": (98485, 115652)},
                     exports={"'27": (0, 114), "'39": (6367, 7994), "'40": (647, 993)})
    got = by(growth.sector_cagr(panel_of(spark, rows)).collect(), "macro_sector")
    energy, plastics = got["Energy & Fuels"], got["Plastics & Rubber"]
    assert energy.import_cagr == pytest.approx(97.76640865622016, rel=1e-12)
    assert energy.export_cagr == 0.0
    assert (energy.imports_y1, energy.exports_y1, energy.balance_y1) == (259438, 114, -259324)
    assert plastics.import_cagr == pytest.approx(13.831025774482697, rel=1e-12)
    assert plastics.export_cagr == pytest.approx(8.613296075576994, rel=1e-12)
    assert (plastics.imports_y1, plastics.exports_y1, plastics.balance_y1) == (385913, 8987, -376926)


def test_panel_rows_every_year_and_world_series(spark):
    rows = [
        row("AAA", "BBB", "M", "07", 2022, 10),
        row("AAA", "BBB", "X", "0801", 2024, 5),
        row("AAA", "BBB", "X", "0802", 2024, 6),
        row("AAA", "WLD", "X", "08", 2024, 100),
        row("BBB", "WLD", "X", "08", 2024, 70),
        row("AAA", "BBB", "M", "07", 2025, 99),
        row("AAA", "BBB", "M", "09", 2019, 99),
    ]
    p = panel_of(spark, rows).collect()
    assert len(p) == 8  # chapters 07 and 08, four years each; 2019 and 2025 are out of range
    cell = by(p, "chapter", "year")
    assert cell[("07", 2022)].imports == 10 and cell[("07", 2023)].imports == 0
    assert cell[("08", 2024)].exports == 11 and cell[("08", 2024)].balance == 11
    assert cell[("08", 2024)].reporter_world_exports == 100 and cell[("08", 2024)].partner_world_exports == 70
    ws = world_series(clean_flow_records(feed(spark, rows))).collect()
    assert len(ws) == 8 and sum(r.world_exports for r in ws) == 170


def test_alignment_keeps_one_sided_codes_with_their_label(spark):
    rows = [row("AAA", "BBB", "X", "05", 2024, 7, label="Only exported"),
            row("AAA", "BBB", "M", "06", 2024, 3, label="Bought"), row("AAA", "BBB", "X", "06", 2024, 4, label="Sold")]
    got = by(bilateral_alignment(clean_flow_records(feed(spark, rows))).collect(), "chapter")
    assert (got["05"].imports, got["05"].exports, got["05"].label) == (0, 7, "Only exported")
    assert got["06"].label == "Bought"


def test_rca_example(spark):
    rows = [row("AAA", "BBB", "X", "01", 2024, 300), row("AAA", "BBB", "X", "02", 2024, 100),
            row("AAA", "WLD", "X", "01", 2024, 1000), row("AAA", "WLD", "X", "02", 2024, 3000),
            row("AAA", "WLD", "X", "03", 2024, 9000)]
    p = panel_of(spark, rows)
    got = {r.chapter: r.rca for r in structure.rca(p).collect()}
    assert got["01"] == pytest.approx(3.0) and got["02"] == pytest.approx(1 / 3)
    strong = structure.strong_rca(p).collect()
    assert [(r.chapter, r.rank) for r in strong] == [("01", 1)]
    edge = panel_of(spark, [row("AAA", "BBB", "X", "01", 2024, 100), row("AAA", "BBB", "X", "02", 2024, 300),
                            row("AAA", "WLD", "X", "01", 2024, 10), row("AAA", "WLD", "X", "02", 2024, 3000)])
    assert structure.strong_rca(edge).count() == 0  # RCA above 1 but exports of exactly 100


def test_top_imports_reports_abs_balance(spark):
    rows = [row("AAA", "BBB", "M", "84", 2024, 900), row("AAA", "BBB", "X", "84", 2024, 1000),
            row("AAA", "BBB", "M", "85", 2024, 500), row("AAA", "BBB", "M", "01", 2024, 500)]
    top = ranking.top_import_products(build_panel(clean_flow_records(feed(spark, rows))), n=2).collect()
    assert [(r.rank, r.chapter, r.deficit) for r in sorted(top, key=lambda r: r.rank)] == [(1, "84", 100), (2, "01", 500)]


def test_coverage_boundaries(spark):
    rows = [row("AAA", "BBB", "M", "84", 2024, 99), row("AAA", "BBB", "X", "84", 2024, 100),
            row("AAA", "BBB", "M", "01", 2024, 50), row("AAA", "BBB", "X", "01", 2024, 50)]
    p = panel_of(spark, rows)
    cov = by(balance.coverage_ranking(p).collect(), "macro_sector")
    assert cov["High-Tech & Machinery"].coverage == 100.0 and cov["High-Tech & Machinery"].status == "DEFICIT"
    gap = by(balance.opportunity_gap(p).collect(), "macro_sector")
    assert gap["High-Tech & Machinery"].coverage_band == "covered"
    dep = by(balance.dependency_index(p).collect(), "macro_sector")
    assert dep["High-Tech & Machinery"].position == "Exporter" and dep["Agriculture & Food"].position == "Importer"
    sides = balance.split_by_sign(p).collect()
    assert [(r.side, r.macro_sector) for r in sides] == [("surplus", "High-Tech & Machinery")]
    sd = balance.surplus_deficit_summary(p).first()
    assert (sd.deficit_sectors, sd.surplus_sectors, sd.deficit_total, sd.surplus_total) == (0, 1, 0, 1)


def test_ties_and_waterfall(spark):
    rows = [row("AAA", "BBB", "M", "84", 2024, 10), row("AAA", "BBB", "M", "01", 2024, 10),
            row("AAA", "BBB", "X", "27", 2024, 4)]
    p = panel_of(spark, rows)
    top = sorted(ranking.top_import_products(p, n=1).collect(), key=lambda r: r.rank)
    assert [r.chapter for r in top] == ["01"]
    wf = sorted(balance.balance_waterfall(p).collect(), key=lambda r: r.step)
    assert [r.macro_sector for r in wf] == ["Agriculture & Food", "High-Tech & Machinery", "Energy & Fuels", "NET BALANCE"]
    assert wf[1].start_bn == pytest.approx(-10e-6) and wf[-1].end_bn == pytest.approx(wf[-2].end_bn)
    assert wf[-1].start_bn == 0.0


def test_quadrant_on_axis(spark):
    rows = pair_rows("AAA", "BBB", imports={"84": (100, 133.1)}, exports={"84": (50, 50)})
    m = growth.competitiveness_matrix(panel_of(spark, rows)).first()
    assert m.import_cagr == pytest.approx(10.0) and m.export_cagr == pytest.approx(0.0, abs=1e-12)
    assert m.quadrant == "on_axis" and m.weight == 50.0


def test_composition_tree_drops_small_products(spark):
    # Chapters 05 and 06 share a sector; each is below the threshold although their sum is not.
    rows = [row("AAA", "BBB", "M", "05", 2024, 600), row("AAA", "BBB", "M", "06", 2024, 600),
            row("AAA", "BBB", "M", "84", 2024, 1000), row("AAA", "BBB", "M", "85", 2024, 1001)]
    tree = structure.composition_tree(panel_of(spark, rows)).collect()
    assert sorted((r.level, r.macro_sector, r.sector, r.value) for r in tree) == [
        ("macro_sector", "High-Tech & Machinery", None, Decimal("1001.000")),
        ("sector", "High-Tech & Machinery", "Electronics & Electrical", Decimal("1001.000")),
    ]


@pytest.mark.parametrize("n, expected, band", [(1, 10000.0, "High concentration"), (4, 2500.0, "High concentration"),
                                               (5, 2000.0, "Moderate concentration"), (10, 1000.0, "Low concentration (competitive)")])
def test_hhi_of_equal_products(spark, n, expected, band):
    rows = [row("AAA", "BBB", "M", f"{c + 1:02d}", 2024, 37) for c in range(n)]
    h = structure.hhi(panel_of(spark, rows)).first()
    assert h.import_hhi == expected and h.import_band == band
