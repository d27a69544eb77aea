"""The agency x snapshot panel and the reports read from it.

The panel keeps one row per prepared quality row. Ownership attaches on the
exact (ccn, snapshot_date); an agency-date without linked owners looks the
same as one with no owners (counts 0, flag false). Lags look at the previous
row present for the agency, however old, and the financial transition fires
on every false-to-true change of the flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.landed import DATE

PANEL_COLUMNS = (
    "ccn",
    "snapshot_date",
    "provider_name",
    "state",
    "quality_star",
    "survey_star",
    "declared_ownership_type",
    "owner_count",
    "financial_owner_count",
    "any_financial_owner",
    "max_owner_pct",
    "prev_quality_star",
    "quality_star_delta",
    "prev_owner_count",
    "owner_count_delta",
    "became_financially_owned",
)

SUMMARY_METRICS = (
    "agencies",
    "snapshots",
    "rows",
    "agencies_with_owner_data",
    "financially_owned_share",
    "mean_quality_star",
    "ownership_transitions_observed",
)


def agency_window():
    return Window.partitionBy("ccn").orderBy(DATE)


BASE_COLUMNS = PANEL_COLUMNS[:11]


def attach_ownership(quality: DataFrame, ownership: DataFrame | None = None) -> DataFrame:
    """Panel columns 1-11: quality rows with their ownership, zero-filled.

    Both inputs are aggregates keyed by (ccn, snapshot_date), so the left
    join meets co-partitioned sides.
    """
    if ownership is None:
        return quality.select(
            *quality.columns,
            F.lit(0).cast("long").alias("owner_count"),
            F.lit(0).cast("long").alias("financial_owner_count"),
            F.lit(False).alias("any_financial_owner"),
            F.lit(None).cast("double").alias("max_owner_pct"),
        )
    return quality.join(ownership, ["ccn", DATE], "left").select(
        *[quality[c] for c in quality.columns],
        F.coalesce(ownership["owner_count"], F.lit(0).cast("long")).alias("owner_count"),
        F.coalesce(ownership["financial_owner_count"], F.lit(0).cast("long")).alias("financial_owner_count"),
        F.coalesce(ownership["any_financial_owner"], F.lit(False)).alias("any_financial_owner"),
        ownership["max_owner_pct"].cast("double").alias("max_owner_pct"),
    )


def add_lags(base: DataFrame) -> DataFrame:
    """Panel columns 12-16 from each agency's previous row, however old.

    One window partitioned by agency; partitions hold one row per snapshot,
    so they stay small whatever the number of agencies.
    """
    w = agency_window()
    prev_star = F.lag("quality_star").over(w)
    prev_count = F.lag("owner_count").over(w)
    prev_flag = F.lag("any_financial_owner").over(w)
    return base.select(
        *BASE_COLUMNS,
        prev_star.alias("prev_quality_star"),
        (F.col("quality_star") - prev_star).alias("quality_star_delta"),
        prev_count.alias("prev_owner_count"),
        (F.col("owner_count") - prev_count).alias("owner_count_delta"),
        F.coalesce(~prev_flag & F.col("any_financial_owner"), F.lit(False)).alias("became_financially_owned"),
    )


def build_panel(quality: DataFrame, ownership: DataFrame | None = None) -> DataFrame:
    """The sixteen-column panel from prepared quality and ownership rows.

    With no ownership the panel is quality-only.
    """
    return add_lags(attach_ownership(quality, ownership))


def transition_rows(panel: DataFrame) -> DataFrame:
    """Panel rows where an agency became financially owned."""
    return panel.where(F.col("became_financially_owned"))


def _share(c: Column) -> Column:
    return F.avg(c.cast("double"))


def panel_summary(panel: DataFrame) -> DataFrame:
    """Seven sanity metrics in long form (metric, value), values as doubles.

    One global aggregation; the distinct counts run as one Expand over the
    panel, which is small next to the owner rows it summarises.
    """
    wide = panel.agg(
        F.count_distinct("ccn").cast("double").alias("agencies"),
        F.count_distinct(DATE).cast("double").alias("snapshots"),
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.count_distinct(F.when(F.col("owner_count") > 0, F.col("ccn"))).cast("double").alias(
            "agencies_with_owner_data"
        ),
        F.round(_share(F.col("any_financial_owner")), 4).alias("financially_owned_share"),
        F.round(F.avg("quality_star"), 3).alias("mean_quality_star"),
        F.count_if("became_financially_owned").cast("double").alias("ownership_transitions_observed"),
    )
    stacked = F.expr(
        f"stack({len(SUMMARY_METRICS)}, "
        + ", ".join(f"{i}, '{m}', {m}" for i, m in enumerate(SUMMARY_METRICS))
        + ") as (_order, metric, value)"
    )
    return wide.select(stacked).orderBy("_order").select("metric", "value")


def summary_by_date(panel: DataFrame) -> DataFrame:
    """The summary metrics per snapshot date, unrounded."""
    per_date = panel.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("agencies"),
        F.count_if(F.col("owner_count") > 0).alias("with_owner_data"),
        F.count_if("any_financial_owner").alias("_financial"),
        F.avg("quality_star").alias("mean_quality_star"),
        F.count_if("became_financially_owned").alias("transitions"),
    )
    return per_date.select(
        DATE,
        "agencies",
        "with_owner_data",
        (F.col("_financial") / F.col("agencies")).alias("financially_owned_share"),
        "mean_quality_star",
        "transitions",
    )


def latest_panel_rows(panel: DataFrame) -> DataFrame:
    """Each agency's row with the greatest snapshot date, unchanged."""
    latest = panel.groupBy("ccn").agg(F.max_by(F.struct(*PANEL_COLUMNS), F.col(DATE)).alias("_row"))
    return latest.select([F.col(f"_row.{c}").alias(c) for c in PANEL_COLUMNS])


def rating_by_ownership_group(panel: DataFrame) -> DataFrame:
    """Mean quality rating by state, date and presence of a financial owner."""
    return panel.groupBy("state", DATE, "any_financial_owner").agg(
        F.count(F.lit(1)).alias("agencies"),
        F.count("quality_star").alias("rated"),
        F.avg("quality_star").alias("mean_quality_star"),
    )


def declared_vs_detected(panel: DataFrame) -> DataFrame:
    """Declared ownership type against ownership detected from rosters."""
    return panel.groupBy("declared_ownership_type", "any_financial_owner").agg(
        F.count(F.lit(1)).alias("panel_rows"),
        F.count_distinct("ccn").alias("agencies"),
    )


def financial_entry_rating_moves(panel: DataFrame) -> DataFrame:
    """Rating moves at agencies that just gained a financial owner vs. the rest."""
    later = panel.where(F.col("prev_owner_count").isNotNull())
    entry = F.col("became_financially_owned")
    delta = F.col("quality_star_delta")
    return later.groupBy(DATE).agg(
        F.count_if(entry).alias("transitions"),
        F.count(F.when(entry, delta)).alias("n_delta_transition"),
        F.avg(F.when(entry, delta)).alias("mean_delta_transition"),
        F.count(F.when(~entry, delta)).alias("n_delta_other"),
        F.avg(F.when(~entry, delta)).alias("mean_delta_other"),
    )


def panel_invariants(panel: DataFrame) -> DataFrame:
    """Violations of the panel's laws, one row per check.

    One aggregation by panel key counts rows and rule breaks per key (rows
    beyond the first are duplicates); a global sum then totals them. A first
    row is one with no previous owner count.
    """
    flagged = F.col("became_financially_owned")
    per_key = panel.groupBy("ccn", DATE).agg(
        (F.count(F.lit(1)) - 1).alias("duplicate_key"),
        F.count_if(flagged & ~F.col("any_financial_owner")).alias("transition_without_flag"),
        F.count_if(flagged & F.col("prev_owner_count").isNull()).alias("first_row_transition"),
        F.count_if(F.col("any_financial_owner") != (F.col("financial_owner_count") > 0)).alias(
            "flag_count_mismatch"
        ),
        F.count_if(F.col("financial_owner_count") > F.col("owner_count")).alias("financial_exceeds_owners"),
    )
    names = (
        "duplicate_key",
        "transition_without_flag",
        "first_row_transition",
        "flag_count_mismatch",
        "financial_exceeds_owners",
    )
    totals = per_key.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    return totals.select(
        F.expr(
            f"stack({len(names)}, " + ", ".join(f"'{n}', {n}" for n in names) + ") as (check, violations)"
        )
    ).select("check", F.col("violations").cast("long").alias("violations"))


def panel_coverage_gaps(panel: DataFrame) -> DataFrame:
    """Per agency: span of its history and how many panel dates inside it are missing.

    Dates are ranked once over the distinct panel dates (a short list, one
    row per pull); an agency's missing count is the number of ranked dates in
    its span minus its own rows.
    """
    dates = panel.select(DATE).distinct()
    # One row per pull date, so this single-partition ranking stays tiny.
    ranked = dates.select(DATE, F.row_number().over(Window.orderBy(DATE)).alias("_pos"))
    per_agency = panel.groupBy("ccn").agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    ranked = ranked
    first = ranked.select(F.col(DATE).alias("first_date"), F.col("_pos").alias("_first_pos"))
    last = ranked.select(F.col(DATE).alias("last_date"), F.col("_pos").alias("_last_pos"))
    spanned = per_agency.join(first, "first_date").join(last, "last_date")
    return spanned.select(
        "ccn",
        "first_date",
        "last_date",
        "snapshots",
        (F.col("_last_pos") - F.col("_first_pos") + 1 - F.col("snapshots")).cast("long").alias("missing"),
    )


def ownership_event_study(panel: DataFrame) -> DataFrame:
    """Mean rating and rating change by quarters from an agency's first financial transition.

    event_time counts calendar quarters: 0 is the quarter in which the agency
    first became financially owned, -1 the one before. Agencies never seen
    with a financial owner are the comparison group, with event_time NULL.
    Agencies that had one from their first row on have no transition to
    measure from and are left out.
    """
    quarter = F.year(DATE) * 4 + F.quarter(DATE)
    events = panel.groupBy("ccn").agg(
        F.min(F.when(F.col("became_financially_owned"), quarter)).alias("_event"),
        F.bool_or("any_financial_owner").alias("_ever"),
    )
    timed = panel.join(events.where(F.col("_event").isNotNull() | ~F.col("_ever")), "ccn")
    return timed.groupBy((quarter - F.col("_event")).cast("int").alias("event_time")).agg(
        F.count_distinct("ccn").alias("agencies"),
        F.count(F.lit(1)).alias("rows"),
        F.count("quality_star").alias("rated"),
        F.avg("quality_star").alias("mean_quality_star"),
        F.count("quality_star_delta").alias("n_delta"),
        F.avg("quality_star_delta").alias("mean_quality_star_delta"),
    )


# The measure that the quality rating summarises.
RATING_MEASURE = "QPC"


def measure_period_alignment(panel: DataFrame, periods: DataFrame, measure: str = RATING_MEASURE) -> DataFrame:
    """Each panel row with the measurement period that its quality rating describes.

    The period is that of the rating's own measure in the same pull, NULL if
    the pull doesn't state it.
    """
    per_pull = periods.where(F.col("measure_code") == measure).groupBy(DATE).agg(
        F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end")
    )
    return panel.join(per_pull, DATE, "left").select(
        "ccn",
        DATE,
        "period_start",
        "period_end",
        F.datediff(F.col(DATE), F.col("period_end")).alias("days_after_period_end"),
        "quality_star",
        "any_financial_owner",
        "became_financially_owned",
    )
