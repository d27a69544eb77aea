"""Reports over the panel against values worked out by hand. All agencies are made up."""

import pytest

from builders import day, enrollments, owners, quality
from snapshot_panel import jobs
from snapshot_panel.operators import panel

WINTER, SPRING, SUMMER = map(day, ("2030-01-01", "2030-04-01", "2030-07-01"))
BASE = (
    "ccn string, snapshot_date date, provider_name string, state string, quality_star double, survey_star double, "
    "declared_ownership_type string, owner_count long, financial_owner_count long, any_financial_owner boolean, "
    "max_owner_pct double"
)


@pytest.fixture(scope="module")
def rows(spark):
    """A gains a financial owner in spring, B misses spring, C starts with financial owners and loses them."""
    seen = [
        ("A", WINTER, "MS", 4.0, "PROPRIETARY", 1, 0),
        ("A", SPRING, "MS", 3.0, "PROPRIETARY", 2, 1),
        ("A", SUMMER, "MS", None, "PROPRIETARY", 2, 1),
        ("B", WINTER, "MS", 2.0, "VOLUNTARY", 0, 0),
        ("B", SUMMER, "MS", 2.5, "VOLUNTARY", 0, 0),
        ("C", SPRING, "TX", 5.0, "PROPRIETARY", 3, 2),
        ("C", SUMMER, "TX", 4.5, "PROPRIETARY", 1, 0),
    ]
    base = [(c, d, f"AGENCY {c}", s, star, 3.0, kind, n, f, f > 0, None) for c, d, s, star, kind, n, f in seen]
    return panel.add_lags(spark.createDataFrame(base, BASE))


def values(report):
    return {tuple(r) for r in report.collect()}


def test_transitions(rows):
    assert [(r.ccn, r.snapshot_date, r.quality_star_delta) for r in panel.transition_rows(rows).collect()] == [("A", SPRING, -1.0)]


def test_summary_of_each_date(rows):
    assert values(panel.summary_by_date(rows)) == {
        (WINTER, 2, 1, 0.0, 3.0, 0),
        (SPRING, 2, 2, 1.0, 4.0, 1),
        (SUMMER, 3, 2, 1 / 3, 3.5, 0),
    }


def test_latest_rows_keep_missing_ratings(rows):
    latest = panel.latest_panel_rows(rows).select("ccn", "snapshot_date", "quality_star", "prev_quality_star")
    assert values(latest) == {("A", SUMMER, None, 3.0), ("B", SUMMER, 2.5, 2.0), ("C", SUMMER, 4.5, 5.0)}


def test_ratings_by_group(rows):
    assert values(panel.rating_by_ownership_group(rows)) == {
        ("MS", WINTER, False, 2, 2, 3.0),
        ("MS", SPRING, True, 1, 1, 3.0),
        ("TX", SPRING, True, 1, 1, 5.0),
        ("MS", SUMMER, True, 1, 0, None),
        ("MS", SUMMER, False, 1, 1, 2.5),
        ("TX", SUMMER, False, 1, 1, 4.5),
    }


def test_declared_against_detected_ownership(rows):
    assert values(panel.declared_vs_detected(rows)) == {
        ("PROPRIETARY", False, 2, 2),
        ("PROPRIETARY", True, 3, 2),
        ("VOLUNTARY", False, 2, 1),
    }


def test_rating_moves_leave_out_first_rows(rows):
    assert values(panel.financial_entry_rating_moves(rows)) == {
        (SPRING, 1, 1, -1.0, 0, None),
        (SUMMER, 0, 0, None, 2, 0.0),
    }


def test_gaps_count_dates_inside_the_span(rows):
    assert values(panel.panel_coverage_gaps(rows)) == {
        ("A", WINTER, SUMMER, 3, 0),
        ("B", WINTER, SUMMER, 2, 1),
        ("C", SPRING, SUMMER, 2, 0),
    }


def test_broken_laws_are_counted(rows):
    assert {r.violations for r in panel.panel_invariants(rows).collect()} == {0}
    twice = rows.union(rows.where("ccn = 'B'"))
    assert {r.check: r.violations for r in panel.panel_invariants(twice).collect()}["duplicate_key"] == 2


def test_an_earlier_build_misses_what_landed_later(spark, scratch):
    pulls = ("2030-01-01", "2030-04-01")
    tables = {
        "quality_history": quality(spark, [(pull, 0, "17", star) for pull, star in zip(pulls, ("4", "3"), strict=True)]),
        "owner_history": owners(spark, [(pull, 0, "E1", "F1", "INDIVIDUAL", "50") for pull in pulls]),
        "enrollment_history": enrollments(spark, [(pull, 0, "E1", "17") for pull in pulls]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    columns = ["snapshot_date", "quality_star", "owner_count"]
    assert values(jobs.panel_as_of(spark, scratch, "2030-02-01").select(*columns)) == {(WINTER, 4.0, 1)}
    assert values(jobs.panel_as_of(spark, scratch).select(*columns)) == {(WINTER, 4.0, 1), (SPRING, 3.0, 1)}
