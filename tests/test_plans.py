"""Physical plans stay JVM-side: no Python evaluation, no cartesian products."""

import pytest

from snapshot_panel import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "build_panel",
        "panel_summary",
        "owner_portfolio",
        "top_owners",
        "owner_set_changes",
        "approx_distinct_owners",
        "ingest_snapshots",
        "resolve_aliases",
        "title_match_join",
        "title_suggestions",
        "panel_invariants",
        "panel_coverage_gaps",
    ],
)
def test_no_python_or_cartesian_nodes(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    assert not [f for f in FORBIDDEN if f in text]


def test_scans_read_only_needed_columns(spark, small):
    text = plan_text(jobs.snapshot_pairing(spark, small))
    assert "ReadSchema: struct<snapshot_date:date>" in text


def test_owner_rollup_needs_no_distinct_expansion(spark, small):
    text = plan_text(jobs.prepare_ownership(spark, small))
    assert "Expand" not in text


def test_building_the_panel_only_reads_the_schemas_of_its_tables(spark, small):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "planning only")
    try:
        jobs.build_panel(spark, small)
        assert len(tracker.getJobIdsForGroup("planning")) <= 3
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_dates_landed_from_outside_are_seen_in_the_same_session(spark, small, scratch):
    history = spark.read.parquet(f"{small}/quality_history.parquet")
    newest = max(r[0] for r in history.select("snapshot_date").distinct().collect())
    target = f"{scratch}/quality_history.parquet"
    history.where(history.snapshot_date < newest).write.parquet(target)
    before = jobs.prepare_quality(spark, scratch).select("snapshot_date").distinct().count()
    history.where(history.snapshot_date == newest).write.mode("append").parquet(target)
    assert jobs.prepare_quality(spark, scratch).select("snapshot_date").distinct().count() == before + 1
    assert jobs.latest_snapshot(spark, scratch).count() > 0
