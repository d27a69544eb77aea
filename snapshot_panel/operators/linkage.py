"""Linking owners to agencies through the enrollment bridge.

Owner rosters carry no agency key. Each owner record names an enrollment, and
an enrollment snapshot maps enrollment ids to agency keys. Names are never
used to link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import keyword_flag, lenient_numeric, normalize_key, strip
from ..schema import ENROLLMENT_FIELDS, OWNER_FIELDS
from ..sources.landed import DATE, ORDINAL, conform


def owner_records(owner_history: DataFrame, fields=OWNER_FIELDS) -> DataFrame:
    """Conformed owner records, one row per (snapshot_date, row_ordinal).

    The enrollment id is stripped; owner id and type stay as delivered. The
    percentage is parsed leniently and the financial flag comes from the
    owner-type keywords.
    """
    conformed = conform(owner_history, fields, table_name="owners")
    return conformed.select(
        DATE,
        ORDINAL,
        strip("enrollment_id").alias("enrollment_id"),
        "owner_id",
        "owner_type",
        lenient_numeric("pct").alias("pct"),
        keyword_flag("owner_type").alias("is_financial"),
    )


def prepare_owners(owner_history: DataFrame, fields=OWNER_FIELDS) -> DataFrame:
    """One row per owner record (repeats of a (date, ordinal) pair collapsed)."""
    return owner_records(owner_history, fields)


def bridge_distinct(enrollment_history: DataFrame, fields=ENROLLMENT_FIELDS) -> DataFrame:
    """Distinct cleaned (bridge_date, enrollment_id, ccn) pairs of each snapshot."""
    conformed = conform(enrollment_history, fields, keep=(DATE,), table_name="enrollments")
    pairs = conformed.select(
        F.col(DATE).alias("bridge_date"),
        strip("enrollment_id").alias("enrollment_id"),
        normalize_key("ccn").alias("ccn"),
    )
    return pairs.where(F.col("enrollment_id").isNotNull() & F.col("ccn").isNotNull()).distinct()


def snapshot_pairing(owner_history: DataFrame, enrollment_history: DataFrame) -> DataFrame:
    """The enrollment snapshot used as the bridge of each owner snapshot date.

    The same date when it exists, otherwise the newest enrollment snapshot,
    even one taken after the owner snapshot. Both inputs shrink to their
    distinct dates before they meet, so this is a join of two date lists.
    """
    owner_dates = owner_history.select(F.col(DATE).alias("owner_date")).distinct()
    bridge_dates = enrollment_history.select(F.col(DATE).alias("same_date")).distinct()
    newest = enrollment_history.select(F.max(DATE)).scalar()
    # Two distinct-date lists: tiny on both sides, so no hint is needed.
    paired = owner_dates.join(bridge_dates, F.col("owner_date") == F.col("same_date"), "left").select(
        "owner_date",
        F.coalesce(F.col("same_date"), newest).alias("bridge_date"),
        F.col("same_date").isNull().alias("fallback"),
    )
    return paired.where(F.col("bridge_date").isNotNull())


def bridge_join(owners: DataFrame, bridge: DataFrame, pairing: DataFrame) -> DataFrame:
    """Owner records linked to every agency their enrollment maps to.

    Owner records without an enrollment id never match. The date pairing has
    one row per owner date and is broadcast; the bridge grows with history
    and is joined by shuffle (or broadcast by adaptive execution when its
    measured size allows).
    """
    dated = owners.where(F.col("enrollment_id").isNotNull()).join(
        pairing.select(F.col("owner_date").alias(DATE), "bridge_date"), DATE
    )
    linked = dated.join(bridge, ["bridge_date", "enrollment_id"], "inner")
    return linked.select(
        DATE, ORDINAL, "ccn", "enrollment_id", "owner_id", "owner_type", "pct", "is_financial"
    )


def prepare_ownership(linked: DataFrame) -> DataFrame:
    """One row per (ccn, snapshot_date) of linked owner records.

    owner_count counts distinct owner ids, all NULL ids together as one
    owner. financial_owner_count counts records, so an owner listed twice
    counts twice and may exceed owner_count. Two hash aggregations replace a
    distinct count: the first collapses (agency, date, owner), which also
    spreads one very large owner across all the agencies it holds.
    """
    per_owner = linked.groupBy("ccn", DATE, "owner_id").agg(
        F.count_if("is_financial").alias("_financial_rows"),
        F.max("pct").alias("_pct"),
    )
    rolled = per_owner.groupBy("ccn", DATE).agg(
        (F.count("owner_id") + F.max(F.col("owner_id").isNull().cast("long"))).alias("owner_count"),
        F.sum("_financial_rows").alias("financial_owner_count"),
        F.max("_pct").alias("max_owner_pct"),
    )
    return rolled.select(
        "ccn",
        DATE,
        "owner_count",
        "financial_owner_count",
        "max_owner_pct",
        (F.col("financial_owner_count") > 0).alias("any_financial_owner"),
    )


def ownership_from_history(owner_history: DataFrame, enrollment_history: DataFrame) -> DataFrame:
    """prepare_ownership straight from the two landed tables.

    """
    return prepare_ownership(linked_owners(owner_history, enrollment_history))


def linked_owners(owner_history: DataFrame, enrollment_history: DataFrame) -> DataFrame:
    """bridge_join straight from the two landed tables."""
    return bridge_join(
        prepare_owners(owner_history),
        bridge_distinct(enrollment_history),
        snapshot_pairing(owner_history, enrollment_history),
    )
