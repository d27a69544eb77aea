"""Landing snapshots: refusal without overwrite, upserts, restart-safe ingest, event study.

All rows are made up for the tests.
"""

import datetime as dt
import json

import pytest

from snapshot_panel.operators.panel import measure_period_alignment, ownership_event_study

PAGES = (
    "source_key string, portal string, dataset_id string, run_date date, request_key string, "
    "page_offset long, page_limit int, fetched_at timestamp_ntz, http_status int, body string"
)


def pages_of(spark, keys):
    rows = []
    for i, key in enumerate(keys):
        body = json.dumps({"results": [{"X": f"{key}-{j}"} for j in range(3)]})
        rows.append((key, "pdc", "ds", dt.date(2027, 1, 7), f"{key}/r", 0, 5, dt.datetime(2027, 1, 7, 1, i), 200, body))
    return spark.createDataFrame(rows, PAGES)


def test_event_study_counts_quarters_from_the_first_transition(spark):
    schema = (
        "ccn string, snapshot_date date, quality_star double, quality_star_delta double, "
        "any_financial_owner boolean, became_financially_owned boolean"
    )
    day = dt.date
    rows = [
        ("A", day(2030, 2, 1), 3.0, None, False, False), ("A", day(2030, 5, 1), 4.0, 1.0, True, True),
        # A pull is missing here: the next row lies two quarters on.
        ("A", day(2030, 11, 1), 2.0, -2.0, False, False), ("A", day(2032, 2, 1), 1.0, -1.0, True, True),
        ("never", day(2030, 2, 1), 5.0, None, False, False),
        ("always", day(2030, 2, 1), 1.0, None, True, False),
    ]
    got = {r.event_time: r for r in ownership_event_study(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {-1, 0, 2, 7, None}
    assert got[2].mean_quality_star_delta == -2.0
    assert (got[None].rows, got[None].mean_quality_star) == (1, 5.0)


def test_ratings_get_the_period_of_their_own_measure(spark):
    day = dt.date
    panel = spark.createDataFrame(
        [("A", day(2030, 5, 1), 4.0, False, False), ("A", day(2030, 8, 1), 4.0, False, False)],
        "ccn string, snapshot_date date, quality_star double, any_financial_owner boolean, became_financially_owned boolean",
    )
    periods = spark.createDataFrame(
        [(day(2030, 5, 1), "QPC", day(2029, 1, 1), day(2029, 12, 31)), (day(2030, 5, 1), "SRV", day(2028, 1, 1), day(2030, 3, 31))],
        "snapshot_date date, measure_code string, period_start date, period_end date",
    )
    got = {r.snapshot_date: (r.period_start, r.days_after_period_end) for r in measure_period_alignment(panel, periods).collect()}
    assert got == {day(2030, 5, 1): (day(2029, 1, 1), 121), day(2030, 8, 1): (None, None)}
