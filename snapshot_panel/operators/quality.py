"""Quality snapshots: conform, clean and keep one record per agency and date."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import has_key, lenient_numeric, normalize_key
from ..schema import QUALITY_FIELDS
from ..sources.landed import DATE, ORDINAL, conform

QUALITY_COLUMNS = (
    "ccn",
    "snapshot_date",
    "provider_name",
    "state",
    "quality_star",
    "survey_star",
    "declared_ownership_type",
)


def cleaned_quality_records(quality_history: DataFrame, fields=QUALITY_FIELDS) -> DataFrame:
    """Every quality record (repeats collapsed) with a cleaned key.

    Records whose key cleans to NULL are dropped.
    """
    conformed = conform(
        quality_history, fields, keep=(DATE, ORDINAL, "provider_name", "state"), table_name="quality"
    )
    return conformed.where(has_key("ccn")).select(
        normalize_key("ccn").alias("ccn"),
        DATE,
        ORDINAL,
        "provider_name",
        "state",
        lenient_numeric("quality_star").alias("quality_star"),
        lenient_numeric("survey_star").alias("survey_star"),
        "declared_ownership_type",
    )


def prepare_quality(quality_history: DataFrame, fields=QUALITY_FIELDS) -> DataFrame:
    """One row per (ccn, snapshot_date): the record that came first in its pull.

    "First" is the smallest row_ordinal, kept even when its values are NULL.
    Few keys are duplicates, so records are dealt out by the panel key as they
    are: combining them before the shuffle would sort them all twice.
    """
    records = cleaned_quality_records(quality_history, fields)
    payload = [c for c in QUALITY_COLUMNS if c not in ("ccn", DATE)]
    first = records.repartition("ccn", DATE).groupBy("ccn", DATE).agg(F.min(F.struct(ORDINAL, *payload)).alias("_first"))
    return first.select("ccn", DATE, *[F.col(f"_first.{c}").alias(c) for c in payload])


def dedupe_keep_first(quality_history: DataFrame, fields=QUALITY_FIELDS) -> DataFrame:
    """Agency keys seen on two or more distinct records of one date, and the winner."""
    records = cleaned_quality_records(quality_history, fields)
    groups = records.groupBy("ccn", DATE).agg(
        F.count_distinct(ORDINAL).alias("_records"),
        F.min(ORDINAL).alias("kept_ordinal"),
        F.min_by(F.col("quality_star").isNull(), F.col(ORDINAL)).alias("kept_rating_null"),
    )
    return groups.where(F.col("_records") >= 2).select(
        "ccn",
        DATE,
        "kept_ordinal",
        (F.col("_records") - 1).alias("dropped"),
        "kept_rating_null",
    )


def snapshot_history(quality_history: DataFrame, fields=QUALITY_FIELDS) -> DataFrame:
    """Every quality record under one schema, values as delivered."""
    raw = tuple(replace(f, required=False, fallback=None) for f in fields)
    conformed = conform(
        quality_history,
        raw,
        keep=(DATE, ORDINAL, "source_dataset_id", "provider_name", "state"),
        table_name="quality",
    )
    return conformed.select(
        DATE,
        ORDINAL,
        "source_dataset_id",
        F.col("ccn").alias("raw_key"),
        "provider_name",
        "state",
        F.col("quality_star").alias("raw_quality_star"),
        F.col("survey_star").alias("raw_survey_star"),
        F.col("declared_ownership_type").alias("raw_ownership_type"),
    )


def latest_snapshot(quality_history: DataFrame, fields=QUALITY_FIELDS) -> DataFrame:
    """prepare_quality restricted to the newest snapshot date.

    The date filter is a scalar subquery on the date column, so a table
    partitioned by date reads only the newest partition.
    """
    newest = quality_history.select(F.max(DATE)).scalar()
    return prepare_quality(quality_history.where(F.col(DATE) == newest), fields)


def suppression_report(prepared_quality: DataFrame) -> DataFrame:
    """Per date: agencies, and how many carry a usable quality and survey rating."""
    per_date = prepared_quality.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("agencies"),
        F.count("quality_star").alias("rated"),
        F.count("survey_star").alias("survey_rated"),
    )
    return per_date.select(
        DATE,
        "agencies",
        "rated",
        "survey_rated",
        (F.lit(1.0) - F.col("rated") / F.col("agencies")).alias("unrated_share"),
    )
