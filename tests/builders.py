"""Small landed tables built inside tests. All rows are made up for the tests."""

import datetime as dt

QUALITY_SCHEMA = (
    "snapshot_date date, source_dataset_id string, row_ordinal long, ccn string, "
    "prvdr_num string, provider_name string, state string, "
    "quality_of_patient_care_star_rating string, star_rating string, "
    "hhcahps_survey_summary_star_rating string, type_of_ownership string, landed_at timestamp_ntz"
)
OWNER_SCHEMA = (
    "snapshot_date date, source_dataset_id string, row_ordinal long, enrollment_id string, "
    "associate_id_owner string, type_owner string, percentage_ownership string, landed_at timestamp_ntz"
)
ENROLLMENT_SCHEMA = (
    "snapshot_date date, source_dataset_id string, row_ordinal long, enrollment_id string, "
    "ccn string, landed_at timestamp_ntz"
)


def day(text):
    return dt.date.fromisoformat(text)


def landed(text):
    return dt.datetime.fromisoformat(text + "T08:00:00")


def quality(spark, rows):
    """rows: (date, ordinal, key, rating[, column]) with column 'ccn' or 'prvdr_num'."""
    out = []
    for r in rows:
        date, ordinal, key, rating = r[:4]
        column = r[4] if len(r) > 4 else "ccn"
        out.append(
            (
                day(date),
                "q",
                ordinal,
                key if column == "ccn" else None,
                key if column == "prvdr_num" else None,
                f"AGENCY {key}",
                "MS",
                rating,
                None,
                "3.5",
                "Proprietary",
                landed(date),
            )
        )
    return spark.createDataFrame(out, QUALITY_SCHEMA)


def owners(spark, rows):
    """rows: (date, ordinal, enrollment_id, owner_id, owner_type, pct)."""
    out = [(day(d), "o", n, e, o, t, p, landed(d)) for d, n, e, o, t, p in rows]
    return spark.createDataFrame(out, OWNER_SCHEMA)


def enrollments(spark, rows):
    """rows: (date, ordinal, enrollment_id, key)."""
    out = [(day(d), "e", n, e, k, landed(d)) for d, n, e, k in rows]
    return spark.createDataFrame(out, ENROLLMENT_SCHEMA)
