"""Audit reports over the landed snapshot tables.

These answer operational questions (which column name a date was read from,
how many keys cleaning rewrote, how late rows landed) with one aggregation
per table, grouped by snapshot date.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import lenient_numeric, normalize_key, strip
from ..sources.landed import DATE, ORDINAL, Field, conform, distinct_records

LATE_DAYS = 7


def key_cleaning_report(records: DataFrame, key_field: Field, table_name: str) -> DataFrame:
    """Per date: records, and how many keys cleaning nulled, rewrote or left non-numeric."""
    raw = conform(records, (replace(key_field, required=False),), table_name=table_name)
    cleaned = normalize_key(F.col(key_field.name))
    keyed = raw.select(DATE, F.col(key_field.name).alias("_raw"), cleaned.alias("_key"))
    present = F.col("_key").isNotNull()
    return keyed.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~present).alias("null_key"),
        F.count_if(present & (F.col("_key") != F.col("_raw"))).alias("changed_key"),
        F.count_if(present & F.col("_key").rlike("[^0-9]")).alias("non_digit_key"),
    ).select(F.lit(table_name).alias("table_name"), DATE, "records", "null_key", "changed_key", "non_digit_key")


def late_landing_report(records: DataFrame, table_name: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Per date: rows, rows landed more than ``late_days`` after the pull, landing span."""
    midnight = F.col(DATE).cast("timestamp_ntz")
    landed = F.col("landed_at").cast("timestamp_ntz")
    deadline = midnight + F.make_dt_interval(F.lit(late_days))
    per_date = records.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(landed > deadline).alias("late_rows"),
        F.min(landed).alias("first_landed"),
        F.max(landed).alias("last_landed"),
    )
    delay = F.timestamp_diff("MICROSECOND", F.col(DATE).cast("timestamp_ntz"), F.col("last_landed"))
    return per_date.select(
        F.lit(table_name).alias("table_name"),
        DATE,
        "rows",
        "late_rows",
        "first_landed",
        "last_landed",
        (delay.cast("double") / F.lit(3.6e9)).alias("max_delay_hours"),
    )


def snapshot_inventory(registry: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Per registered source: snapshots landed, newest date and record count.

    ``landed`` maps a source key to its landed table. Each table reduces to
    its distinct (date, ordinal) records before the small per-source union.
    """
    per_source = None
    for key, table in landed.items():
        counted = (
            table.select(DATE, ORDINAL)
            .distinct()
            .groupBy(DATE)
            .agg(F.count(F.lit(1)).alias("_records"))
            .agg(
                F.count(F.lit(1)).alias("snapshots"),
                F.max(DATE).alias("latest_date"),
                F.coalesce(F.sum("_records"), F.lit(0)).cast("long").alias("records"),
            )
            .select(F.lit(key).alias("key"), "snapshots", "latest_date", "records")
        )
        per_source = counted if per_source is None else per_source.unionByName(counted)
    keys = registry.select("key").distinct()
    joined = keys.join(per_source, "key", "left") if per_source is not None else keys
    return joined.select(
        "key",
        F.coalesce(F.col("snapshots"), F.lit(0).cast("long")).alias("snapshots"),
        F.col("latest_date") if per_source is not None else F.lit(None).cast("date").alias("latest_date"),
        F.coalesce(F.col("records"), F.lit(0).cast("long")).alias("records"),
    )


def distinct_texts(columns: list[DataFrame], name: str) -> DataFrame:
    """Distinct non-NULL texts of several single-column DataFrames, as ``name``."""
    out = None
    for df in columns:
        c = df.select(F.col(df.columns[0]).alias(name)).where(F.col(name).isNotNull())
        out = c if out is None else out.unionByName(c)
    return out.distinct()


def normalize_key_report(raw_keys: DataFrame) -> DataFrame:
    """Each distinct raw key text and its cleaned agency key."""
    return raw_keys.select("raw_key", normalize_key("raw_key").alias("ccn"))


def lenient_numeric_report(raw_texts: DataFrame) -> DataFrame:
    """Each distinct raw measure text and the double it parses to (or NULL)."""
    return raw_texts.select("raw_text", lenient_numeric("raw_text").alias("value"))


_DAY = r"(\d{2}/\d{2}/\d{4}|\d{4}-\d{2}-\d{2})"
_RANGE = rf"^{_DAY} - {_DAY}$"


def _parse_day(text):
    return F.coalesce(F.try_to_date(text, "MM/dd/yyyy"), F.try_to_date(text, "yyyy-MM-dd"))


def measure_period_parse(measure_periods: DataFrame) -> DataFrame:
    """Measurement period of each measure record, parsed from its date range text."""
    records = distinct_records(measure_periods)
    text = strip("measure_date_range")
    ok = text.rlike(_RANGE)
    start = _parse_day(F.when(ok, F.regexp_extract(text, _RANGE, 1)))
    end = _parse_day(F.when(ok, F.regexp_extract(text, _RANGE, 2)))
    both = start.isNotNull() & end.isNotNull()
    return records.select(
        DATE,
        ORDINAL,
        F.upper(strip("measure_code")).alias("measure_code"),
        "measure_name",
        F.when(both, start).alias("period_start"),
        F.when(both, end).alias("period_end"),
    )


def approx_rating_quantiles(prepared_quality: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the quality rating per state and date.

    percentile_approx keeps a bounded summary per group, so the cost does
    not grow with the number of agencies in a state.
    """
    rated = prepared_quality.where(F.col("quality_star").isNotNull())
    per_group = rated.groupBy("state", DATE).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("quality_star", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return per_group.select(
        "state",
        DATE,
        "n",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )
