"""Panel build: linkage, roll-up, lags and the summary, on hand-built snapshots."""

import pytest

from builders import day, enrollments, owners, quality
from snapshot_panel.operators import linkage
from snapshot_panel.operators.quality import dedupe_keep_first, prepare_quality
from snapshot_panel.sources.landed import SchemaDrift


def rows_by_date(df):
    return {r["snapshot_date"].isoformat(): r for r in df.collect()}


def test_aliases_are_chosen_per_date(spark):
    q = quality(
        spark,
        [("2026-01-01", 0, "7001", "4", "ccn"), ("2026-04-01", 0, "7001", "3", "prvdr_num")],
    )
    got = rows_by_date(prepare_quality(q))
    assert got["2026-01-01"].ccn == got["2026-04-01"].ccn == "007001"


def test_missing_rating_column_is_schema_drift(spark):
    q = quality(spark, [("2026-01-01", 0, "7001", None)]).drop(
        "quality_of_patient_care_star_rating", "star_rating"
    )
    with pytest.raises(SchemaDrift):
        prepare_quality(q)


def test_date_without_rating_fails_when_run(spark):
    q = quality(spark, [("2026-01-01", 0, "7001", "4"), ("2026-04-01", 0, "7001", None)])
    with pytest.raises(Exception, match="schema drift"):
        prepare_quality(q).collect()


def test_keep_first_record_even_if_null(spark):
    q = quality(spark, [("2026-01-01", 5, "7001", None), ("2026-01-01", 9, "007001", "4")])
    rows = prepare_quality(q).collect()
    assert len(rows) == 1 and rows[0].quality_star is None
    report = dedupe_keep_first(q).collect()
    assert [(r.kept_ordinal, r.dropped, r.kept_rating_null) for r in report] == [(5, 1, True)]


def test_repeated_records_collapse(spark):
    q = quality(spark, [("2026-01-01", 5, "7001", "4"), ("2026-01-01", 5, "7001", "4")])
    assert dedupe_keep_first(q).count() == 0
    assert prepare_quality(q).count() == 1


def ownership_of(spark, owner_rows, bridge_rows):
    o, e = owners(spark, owner_rows), enrollments(spark, bridge_rows)
    return linkage.ownership_from_history(o, e)


def test_null_owner_ids_count_once(spark):
    rows = [
        ("2026-01-01", 0, "O1", "A", "INDIVIDUAL", "10"),
        ("2026-01-01", 1, "O1", None, "INDIVIDUAL", "10"),
        ("2026-01-01", 2, "O1", None, "INDIVIDUAL", "10"),
    ]
    got = ownership_of(spark, rows, [("2026-01-01", 0, "O1", "7001")]).collect()
    assert got[0].owner_count == 2


def test_null_enrollment_ids_never_join(spark):
    got = ownership_of(
        spark, [("2026-01-01", 0, None, "A", "INDIVIDUAL", "10")], [("2026-01-01", 0, None, "7001")]
    )
    assert got.count() == 0


def test_financial_rows_can_exceed_owners(spark):
    rows = [
        ("2026-01-01", 0, "O1", "H", "HOLDING COMPANY", "10"),
        ("2026-01-01", 1, "O1", "H", "holding company", "10"),
    ]
    got = ownership_of(spark, rows, [("2026-01-01", 0, "O1", "7001")]).collect()[0]
    assert (got.owner_count, got.financial_owner_count) == (1, 2)


def test_fallback_bridge_is_newest_even_if_later(spark):
    o = owners(spark, [("2026-04-01", 0, "O1", "A", "INDIVIDUAL", "10")])
    e = enrollments(spark, [("2026-01-01", 0, "O1", "1111"), ("2026-07-01", 0, "O1", "2222")])
    pairing = linkage.snapshot_pairing(o, e).collect()
    assert [(r.owner_date, r.bridge_date, r.fallback) for r in pairing] == [
        (day("2026-04-01"), day("2026-07-01"), True)
    ]
    got = linkage.ownership_from_history(o, e).collect()
    assert [(r.ccn, r.snapshot_date) for r in got] == [("002222", day("2026-04-01"))]


def test_enrollment_with_two_agencies_fans_out(spark):
    got = ownership_of(
        spark,
        [("2026-01-01", 0, " O1 ", "A", "INVESTMENT FIRM", "N/A")],
        [("2026-01-01", 0, "O1", "7001"), ("2026-01-01", 1, "O1", "7002"), ("2026-01-01", 2, "O1", "7002")],
    ).collect()
    assert sorted(r.ccn for r in got) == ["007001", "007002"]
    assert all(r.max_owner_pct is None and r.any_financial_owner for r in got)


def test_panel_invariants_hold_on_real_tables(spark, small):
    from snapshot_panel import jobs

    checks = {r.check: r.violations for r in jobs.panel_invariants(spark, small).collect()}
    assert checks["duplicate_key"] == 0
    assert checks["transition_without_flag"] == 0
    assert checks["first_row_transition"] == 0
    assert checks["flag_count_mismatch"] == 0
