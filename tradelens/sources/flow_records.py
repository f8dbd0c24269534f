"""Cleaning of the statistics feed into current trade figures.

The feed (``flow_records``) holds one row per submitted figure: a reporter,
partner, direction, product and year, with the value as text. It is dirty:
resends, revisions, late rows, spelling variants of codes and directions.

A *figure* is ``(reporter, partner, flow, code, year)``. Cleaning keeps, for
each figure, the accepted row with the highest revision (ties: later
``received_at``, then higher ``record_id``). The figure key has no hot value:
even the largest reporter spreads over thousands of figures, each with a
handful of rows, so the one shuffle by figure key stays balanced; copies of
one row are combined before that shuffle, so even a row resent very many
times reaches its reducer only once per map task.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.codes import (
    hs_chapter,
    is_total_code,
    is_valid_code,
    normalize_code,
    normalize_country,
    normalize_flow,
)
from tradelens.functions.values import is_oversized, parse_value
from tradelens.operators.classify import macro_sector_of, sector_of
from tradelens.operators.latest import latest_per_key, latest_whole_rows

WORLD = "WLD"

FIGURE_KEY = ["reporter", "partner", "flow", "code", "year"]

# The same key, product first. Rows are shuffled and stored in the order they
# are grouped by, and those of one product have the same code and label, so
# they compress far better side by side.
FIGURE_KEY_BY_PRODUCT = ["code", "flow", "year", "reporter", "partner"]

FLOW_COLUMNS = [
    "reporter", "partner", "flow", "code", "year", "chapter",
    "value", "label", "revision", "received_at",
]

# Columns of the stored flows table: the figure plus the identity of the row
# it came from, which later merges need to break ties.
STORED_FLOW_COLUMNS = FLOW_COLUMNS + ["record_id"]

# Schema of the raw feed, declared so that streaming reads need no inference.
FEED_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("reporter", T.StringType()),
    T.StructField("partner", T.StringType()),
    T.StructField("flow", T.StringType()),
    T.StructField("hs_code", T.StringType()),
    T.StructField("hs_label", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("is_mirror", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

# Schema of the stored flows table.
STORED_FLOW_SCHEMA = T.StructType([
    T.StructField("reporter", T.StringType()),
    T.StructField("partner", T.StringType()),
    T.StructField("flow", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("chapter", T.StringType()),
    T.StructField("value", T.DecimalType(20, 3)),
    T.StructField("label", T.StringType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("record_id", T.LongType()),
])

REJECT_COLUMNS = ["record_id", "reason", "reporter", "flow", "hs_code", "value_text", "received_at"]


def normalize_records(records: DataFrame) -> DataFrame:
    """Typed, normalised feed rows, one per input row, with a reject reason.

    ``reason`` is ``bad_flow`` for an unknown or NULL direction, else
    ``bad_code`` for a code that is not 2 or 4 digits; NULL for accepted rows
    and for ``TOTAL`` rows, which are never rejects (``is_total`` marks them).
    """
    code = normalize_code(F.col("hs_code"))
    flow = normalize_flow(F.col("flow"))
    is_total = is_total_code(F.col("hs_code"))
    return records.select(
        F.col("record_id"),
        normalize_country(F.col("reporter")).alias("reporter"),
        normalize_country(F.col("partner")).alias("partner"),
        flow.alias("flow"),
        code.alias("code"),
        F.col("year"),
        hs_chapter(code).alias("chapter"),
        parse_value(F.col("value_text")).alias("value"),
        F.trim(F.col("hs_label")).alias("label"),
        F.col("revision"),
        F.col("received_at"),
        F.col("is_mirror"),
        is_total.alias("is_total"),
        F.when(is_total, F.lit(None).cast("string"))
        .when(flow.isNull(), F.lit("bad_flow"))
        .when(~is_valid_code(code), F.lit("bad_code"))
        .alias("reason"),
        F.col("flow").alias("raw_flow"),
        F.col("hs_code").alias("raw_hs_code"),
        F.col("value_text"),
        F.col("reporter").alias("raw_reporter"),
    )


# Order that makes a figure's current row the greatest: highest revision,
# then latest arrival, then highest record id.
LATEST_ORDER = ["revision", "received_at", "record_id"]


def keep_current(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: highest revision, then latest arrival, then highest id.

    Exact resends share every ordering column and collapse to one row; they
    collapse before the shuffle, so a figure resent many times stays cheap.
    """
    return latest_per_key(rows, key, LATEST_ORDER)


def accepted_rows(records: DataFrame) -> DataFrame:
    """Normalised product rows that belong to a figure (no rejects, no totals)."""
    return accepted_of(normalize_records(records))


def accepted_of(normalized: DataFrame) -> DataFrame:
    """The rows of ``normalize_records`` that belong to a figure, as stored-flow columns."""
    return normalized.filter(F.col("reason").isNull() & ~F.col("is_total")).select(*STORED_FLOW_COLUMNS)


def clean_flow_records(records: DataFrame) -> DataFrame:
    """Current figures of the feed, with the winning row's ``record_id``."""
    return keep_current(accepted_rows(records), FIGURE_KEY)


def figures_as_of(records: DataFrame, dates: list[date]) -> DataFrame:
    """The figures as they stood at the start (UTC) of each of ``dates``, named by ``as_of``.

    Every row counts for the dates on or after its arrival, and per date the
    current one of them is kept; copies combine before the shuffle.
    """
    moments = F.array(*(F.struct(F.lit(day).alias("as_of"), F.lit(datetime(day.year, day.month, day.day, tzinfo=timezone.utc)).alias("moment"))
                        for day in sorted(set(dates))))
    rows = accepted_rows(records).withColumn("_known", F.filter(moments, lambda known: known["moment"] >= F.col("received_at")))
    return keep_current(rows.select("*", F.inline("_known")).drop("_known", "moment"), [*FIGURE_KEY, "as_of"])


def figures_with_estimates(records: DataFrame) -> DataFrame:
    """Current figures with ``is_mirror``: true if estimated from the partner's declarations."""
    n = normalize_records(records).filter(F.col("reason").isNull() & ~F.col("is_total"))
    return keep_current(n.select(*STORED_FLOW_COLUMNS, "is_mirror"), FIGURE_KEY)


def declared_figures(records: DataFrame) -> DataFrame:
    """Current figures that the reporter declared, without those estimated from the partner's declarations."""
    return figures_with_estimates(records).filter(~F.coalesce("is_mirror", F.lit(False))).drop("is_mirror")


HISTORY_COLUMNS = [*FIGURE_KEY, "revision", "value", "valid_from", "valid_to"]


def flow_history(records: DataFrame) -> DataFrame:
    """Every release of each figure with the time span in which it was current.

    A release is current from its arrival until a release of the same or a
    higher revision arrives; ``valid_to`` is null if none has. Releases that
    arrive after a higher revision were never current and give no row. Of
    releases that arrive at one moment only the current one is kept, which
    also merges resends before the shuffle.
    """
    moments = latest_per_key(accepted_rows(records), [*FIGURE_KEY, "received_at"], ["revision", "record_id"])
    arrival = Window.partitionBy(*FIGURE_KEY).orderBy("received_at")
    highest = F.max("revision").over(arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    current = moments.withColumn("_highest", highest).filter(F.col("revision").eqNullSafe(F.col("_highest")))
    return current.select(*FIGURE_KEY, "revision", "value", F.col("received_at").alias("valid_from"),
                          F.lead("received_at").over(arrival).alias("valid_to"))


def current_stored_rows(rows: DataFrame) -> DataFrame:
    """The current row of every figure, in all stored-flow columns, for writing the flows table.

    The chapter follows from the code, so it is not shuffled.
    """
    latest = latest_whole_rows(rows.drop("chapter"), FIGURE_KEY_BY_PRODUCT, LATEST_ORDER)
    return latest.withColumn("chapter", hs_chapter(F.col("code"))).select(*STORED_FLOW_COLUMNS)


def flow_record_rejects(records: DataFrame) -> DataFrame:
    """Feed rows that cannot be assigned to a figure, one per ``record_id``.

    The raw direction, code and value text are kept as submitted, so the
    quarantine shows what arrived. Resends of a rejected row appear once.
    """
    return rejects_of(normalize_records(records))


def rejects_of(normalized: DataFrame) -> DataFrame:
    """The rejected rows of ``normalize_records``, one per ``record_id``."""
    return normalized.filter(F.col("reason").isNotNull()).select(
        "record_id",
        "reason",
        F.col("reporter"),
        F.col("raw_flow").alias("flow"),
        F.col("raw_hs_code").alias("hs_code"),
        "value_text",
        "received_at",
    ).dropDuplicates(["record_id"])


def oversized_values(records: DataFrame) -> DataFrame:
    """Accepted feed rows whose value counts as 0 because the number is too large, one per ``record_id``."""
    return oversized_of(normalize_records(records))


def oversized_of(normalized: DataFrame) -> DataFrame:
    """The rows of ``normalize_records`` whose number is too large, one per ``record_id``."""
    rows = normalized.filter(is_oversized(F.col("value_text")) & F.col("reason").isNull())
    return rows.select("record_id", *FIGURE_KEY, "value_text", "received_at").dropDuplicates(["record_id"])


def value_parsing(records: DataFrame) -> DataFrame:
    """Each distinct submitted value text with the amount the analyses use."""
    texts = records.select("value_text").distinct()
    return texts.select("value_text", parse_value(F.col("value_text")).alias("value"))


def classify_codes(records: DataFrame) -> DataFrame:
    """Each distinct submitted product code with its normal form and classes."""
    codes = records.select("hs_code").filter(F.col("hs_code").isNotNull()).distinct()
    code = normalize_code(F.col("hs_code"))
    return (
        codes.select("hs_code", code.alias("code"))
        .withColumn("chapter", hs_chapter(F.col("code")))
        .select(
            "hs_code",
            "code",
            "chapter",
            sector_of(F.col("chapter")).alias("sector"),
            macro_sector_of(F.col("chapter")).alias("macro_sector"),
        )
    )


# Code that stands for a reported TOTAL figure while totals and products
# are deduplicated together; product codes are digits, so it cannot clash.
TOTAL_CODE = "TOTAL"


def total_row_check(records: DataFrame) -> DataFrame:
    """Reported ``TOTAL`` figures against the sum of their current products.

    Totals are deduplicated like figures, per (reporter, partner, flow,
    year); the product sum adds chapter and heading figures alike. One scan
    feeds both: totals and accepted product rows pass through the same
    latest-row choice (a total keyed by ``TOTAL_CODE``), then one
    aggregation per (reporter, partner, flow, year) gives the reported total
    and the product sum side by side, without a join.
    """
    n = normalize_records(records)
    total = F.col("is_total")
    rows = n.filter((total & F.col("flow").isNotNull()) | (F.col("reason").isNull() & ~total)).select(
        "reporter", "partner", "flow",
        F.when(total, F.lit(TOTAL_CODE)).otherwise(F.col("code")).alias("code"),
        "year", "value", "revision", "received_at", "record_id",
    )
    is_total_row = F.col("code") == TOTAL_CODE
    sums = keep_current(rows, FIGURE_KEY).groupBy("reporter", "partner", "flow", "year").agg(
        F.max(is_total_row).alias("_has_total"),
        F.max(F.when(is_total_row, F.col("value"))).cast("decimal(38,3)").alias("reported_total"),
        F.sum(F.when(~is_total_row, F.col("value"))).cast("decimal(38,3)").alias("product_sum"),
    )
    product_sum = F.coalesce(F.col("product_sum"), F.lit(0).cast("decimal(38,3)"))
    return sums.filter(F.col("_has_total")).select(
        "reporter",
        "partner",
        "flow",
        "year",
        "reported_total",
        product_sum.alias("product_sum"),
        (F.col("reported_total") - product_sum).cast("decimal(38,3)").alias("difference"),
    )


def revision_impact(records: DataFrame) -> DataFrame:
    """How much revisions moved each reporter's bilateral totals.

    Per reporter, direction and year: the sum of bilateral figures as first
    released (lowest revision, then earliest arrival, then lowest record
    id) and as currently held, the change, and how many figures have a
    current row other than their first release. One aggregate per figure
    finds both rows (copies combine before the shuffle), a second one per
    reporter, direction and year adds them up. World figures are left out,
    since they would count the same trade twice.
    """
    rows = accepted_rows(records).filter(F.col("partner") != WORLD)
    rank = F.struct(*LATEST_ORDER)
    figures = rows.groupBy(*FIGURE_KEY).agg(
        F.min_by(F.col("value"), rank).alias("first_value"),
        F.max_by(F.col("value"), rank).alias("current_value"),
        (F.min(rank) != F.max(rank)).alias("revised"),
    )
    sums = figures.groupBy("reporter", "flow", "year").agg(
        F.sum("first_value").cast("decimal(38,3)").alias("first_release"),
        F.sum("current_value").cast("decimal(38,3)").alias("current"),
        F.count(F.lit(1)).alias("figures"),
        F.count_if(F.col("revised")).alias("revised_figures"),
    )
    return sums.select(
        "reporter", "flow", "year", "first_release", "current",
        (F.col("current") - F.col("first_release")).cast("decimal(38,3)").alias("change"),
        "figures", "revised_figures",
    )
