"""The analysis panel: one row per pair, chapter and year.

Every analysis reads the panel: imports and exports of a (reporter, partner)
pair per chapter and year, the trade balance, the world series that indices
compare against, and the chapter's classification.

The panel is built from one aggregation of the current figures: per
(reporter, partner, chapter), a conditional sum per direction and year.
Figures are dealt to the tasks by that key first: few of them share a cell, so
sums per input task would hold nearly every cell in memory and save little.
World figures (partner
``WLD``) go through the same aggregation and are split off afterwards by an
aggregated flag; a flag on the partner column itself would be pushed below
the aggregation into separate scans of the feed, while the aggregated flag
lets the bilateral and world branches share one scan and one exchange.
``inline`` then turns each wide row into one row per year, so every (pair,
chapter) has a row in every year of the range, zero-filled, without a join
against a year list. World values reach the bilateral rows through two windows on the
aggregated rows, one keyed by the reporter and one by the partner, so the
panel needs no join and reads the feed once. Each window partition holds
one country's chapter across its counterparts, bounded by the country list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.values import SUM_TYPE, as_amount
from tradelens.operators.classify import classify
from tradelens.sources.flow_records import WORLD

FIRST_YEAR = 2021
LAST_YEAR = 2024

PAIR = ["reporter", "partner"]

PANEL_COLUMNS = [
    "reporter", "partner", "chapter", "year", "macro_sector", "sector",
    "imports", "exports", "balance",
    "reporter_world_exports", "reporter_world_imports", "partner_world_exports",
]


def year_range(y0: int, y1: int) -> list[int]:
    if y1 < y0:
        raise ValueError(f"last year {y1} is before first year {y0}")
    return list(range(y0, y1 + 1))


def _yearly_sum(flow: str, year: int) -> Column:
    return F.sum(F.when((F.col("flow") == flow) & (F.col("year") == year), F.col("value")))


def _in_range(flows: DataFrame, y0: int, y1: int) -> DataFrame:
    return flows.filter(F.col("year").between(y0, y1))


def _cells(flows: DataFrame, years: list[int], by: tuple[str, ...] = ()) -> DataFrame:
    """Wide yearly sums per (reporter, partner, chapter) and ``by``, world partner included."""
    aggs = []
    for y in years:
        aggs.append(_yearly_sum("M", y).alias(f"m_{y}"))
        aggs.append(_yearly_sum("X", y).alias(f"x_{y}"))
    aggs.append(F.max(F.col("partner") == WORLD).alias("_world"))
    cell = [*by, "reporter", "partner", "chapter"]
    return _in_range(flows, years[0], years[-1]).repartition(*cell).groupBy(*cell).agg(*aggs)


def _world_wide(cells: DataFrame, years: list[int]) -> DataFrame:
    world = cells.filter(F.col("_world"))
    cols = []
    for y in years:
        cols.append(F.col(f"x_{y}").alias(f"wx_{y}"))
        cols.append(F.col(f"m_{y}").alias(f"wm_{y}"))
    return world.select("reporter", "chapter", *cols)


def world_series(flows: DataFrame, y0: int = FIRST_YEAR, y1: int = LAST_YEAR) -> DataFrame:
    """The reporter's trade with the world per chapter and year.

    One row per (reporter, chapter) with any world figure in the range, in
    every year of the range; headings add into their chapter; absent is 0.
    """
    years = year_range(y0, y1)
    wide = _world_wide(_cells(flows, years), years)
    rows = F.inline(
        F.array(*[
            F.struct(
                F.lit(y).alias("year"),
                as_amount(F.col(f"wx_{y}")).alias("world_exports"),
                as_amount(F.col(f"wm_{y}")).alias("world_imports"),
            )
            for y in years
        ])
    )
    return wide.select("reporter", "chapter", rows)


def bilateral_alignment(flows: DataFrame, y0: int = FIRST_YEAR, y1: int = LAST_YEAR) -> DataFrame:
    """Imports and exports side by side per pair, chapter and year.

    Equivalent to a full outer match of the two directions: a row exists
    when either side has a figure, the absent side is 0. Grouping once by
    the match key gives that result without a join. ``label`` is the
    smallest label of the pair's imports figures of the chapter in any of
    the years, else of its exports figures.
    """
    bil = _in_range(flows, y0, y1).filter(F.col("partner") != WORLD)
    is_m = F.col("flow") == "M"
    is_x = F.col("flow") == "X"
    by_year = bil.groupBy("reporter", "partner", "chapter", "year").agg(
        as_amount(F.sum(F.when(is_m, F.col("value")))).alias("imports"),
        as_amount(F.sum(F.when(is_x, F.col("value")))).alias("exports"),
        F.min(F.when(is_m, F.col("label"))).alias("_import_label"),
        F.min(F.when(is_x, F.col("label"))).alias("_export_label"),
    )
    chapter = Window.partitionBy("reporter", "partner", "chapter")
    label = F.coalesce(F.min("_import_label").over(chapter), F.min("_export_label").over(chapter))
    return by_year.withColumn("label", label).drop("_import_label", "_export_label")


def _with_world_sums(cells: DataFrame, years: list[int], by: tuple[str, ...] = ()) -> DataFrame:
    """Wide yearly sums with those of both countries' trade with the world beside them."""
    world_x = {y: F.when(F.col("_world"), F.col(f"x_{y}")) for y in years}
    world_m = {y: F.when(F.col("_world"), F.col(f"m_{y}")) for y in years}
    # A reporter's world row shares (reporter, chapter) with its bilateral rows.
    same_reporter = Window.partitionBy(*by, "reporter", "chapter")
    # The partner's world row is (partner, WLD, chapter): keyed by the partner
    # for bilateral rows and by the reporter for world rows, it falls in the
    # same window as every bilateral row naming that partner.
    country = F.when(F.col("_world"), F.col("reporter")).otherwise(F.col("partner"))
    same_partner = Window.partitionBy(*by, "_country", "chapter")
    return cells.select(
        "*",
        *[F.max(world_x[y]).over(same_reporter).alias(f"wx_{y}") for y in years],
        *[F.max(world_m[y]).over(same_reporter).alias(f"wm_{y}") for y in years],
        country.alias("_country"),
    ).select("*", *[F.max(world_x[y]).over(same_partner).alias(f"pwx_{y}") for y in years])


WORLD_SERIES = {"reporter_world_exports": "wx", "reporter_world_imports": "wm", "partner_world_exports": "pwx"}


def build_panel(flows: DataFrame, y0: int = FIRST_YEAR, y1: int = LAST_YEAR, world: bool = True,
                by: tuple[str, ...] = ()) -> DataFrame:
    """The panel of every pair with a bilateral figure in ``y0..y1``.

    Rows: every (reporter, partner, chapter) with any bilateral figure in
    the range, in every year of the range; absent values are 0. World
    series: the reporter's exports and imports to ``WLD`` and the partner's
    own exports to ``WLD`` for the chapter and year. With ``world`` false
    their columns and the work for them are left out. ``by`` names columns of
    ``flows`` whose values have a panel each.
    """
    years = year_range(y0, y1)
    cells = _cells(flows, years, by)
    series = {"imports": "m", "exports": "x"}
    if world:
        cells = _with_world_sums(cells, years, by)
        series |= WORLD_SERIES
    rows = F.inline(F.array(*[
        F.struct(F.lit(y).alias("year"), *[as_amount(F.col(f"{short}_{y}")).alias(name) for name, short in series.items()])
        for y in years
    ]))
    long = cells.filter(~F.col("_world")).select(*by, "reporter", "partner", "chapter", rows)
    long = long.withColumn("balance", (F.col("exports") - F.col("imports")).cast(SUM_TYPE))
    return classify(long).select(*by, *[c for c in PANEL_COLUMNS if world or c not in WORLD_SERIES])


FILE_PANEL_COLUMNS = [
    "reporter", "partner", "chapter", "year", "macro_sector",
    "imports", "exports", "balance", "reporter_world_exports",
]


def file_panel(report_rows: DataFrame, y0: int = FIRST_YEAR, y1: int = LAST_YEAR) -> DataFrame:
    """The panel built from parsed report files instead of the feed.

    ``report_rows`` are long rows ``(reporter, partner, series, code, year,
    value)``. Rows: every (reporter, partner, chapter) found in either
    direction's file, in every year of the range; the chapter is the code
    left-padded to two characters. Like ``build_panel``, one aggregation
    gives a wide row per (pair, chapter) that ``inline`` turns into years.
    """
    years = year_range(y0, y1)
    rows = report_rows.withColumn("chapter", F.lpad(F.col("code"), 2, "0"))
    aggs = []
    for y in years:
        for series, short in (("imports", "m"), ("exports", "x"), ("reporter_world_exports", "w")):
            cond = (F.col("series") == series) & (F.col("year") == y)
            aggs.append(F.sum(F.when(cond, F.col("value"))).alias(f"{short}_{y}"))
    wide = rows.groupBy("reporter", "partner", "chapter").agg(*aggs)
    long = wide.select(
        "reporter", "partner", "chapter",
        F.inline(F.array(*[
            F.struct(
                F.lit(y).alias("year"),
                as_amount(F.col(f"m_{y}")).alias("imports"),
                as_amount(F.col(f"x_{y}")).alias("exports"),
                as_amount(F.col(f"w_{y}")).alias("reporter_world_exports"),
            )
            for y in years
        ])),
    )
    long = long.withColumn("balance", (F.col("exports") - F.col("imports")).cast(SUM_TYPE))
    return classify(long).select(*FILE_PANEL_COLUMNS)


def mirror_gap(flows: DataFrame) -> DataFrame:
    """Declared imports against the partner's declared exports (mirror figures).

    Per importer, exporter, chapter and year: what the importer reports
    buying from the exporter and what the exporter reports selling to it,
    the gap, and the gap's share of the two together (0 when both are 0).
    Gap and share are null when one side has declared nothing. ``flows``
    holds declared figures, no estimates. An imports row is keyed by
    (reporter, partner), an exports row by (partner, reporter), so one
    aggregation lines up both declarations without a join; the flags tell
    whether each side reported at all.
    """
    bil = flows.filter(F.col("partner") != WORLD)
    is_m = F.col("flow") == "M"
    importer = F.when(is_m, F.col("reporter")).otherwise(F.col("partner"))
    exporter = F.when(is_m, F.col("partner")).otherwise(F.col("reporter"))
    g = bil.groupBy(importer.alias("importer"), exporter.alias("exporter"), "chapter", "year").agg(
        as_amount(F.sum(F.when(is_m, F.col("value")))).alias("declared_imports"),
        as_amount(F.sum(F.when(~is_m, F.col("value")))).alias("mirror_exports"),
        (F.count_if(is_m) > 0).alias("import_reported"),
        (F.count_if(~is_m) > 0).alias("export_reported"),
    )
    m, x = F.col("declared_imports"), F.col("mirror_exports")
    both = (m + x).cast("double")
    declared = F.col("import_reported") & F.col("export_reported")
    return g.select(
        "importer", "exporter", "chapter", "year", "declared_imports", "mirror_exports",
        F.when(declared, (m - x).cast(SUM_TYPE)).alias("gap"),
        F.when(~declared, None).when(both > 0, F.abs((m - x).cast("double")) / both * 100.0).otherwise(0.0).alias("gap_share"),
        "import_reported", "export_reported",
    )
