"""Exits, concentration and exposure against plain Python. All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest

from snapshot_panel.operators import market

DATES = [dt.date(2030, m, 2) for m in (1, 4, 7, 10)]
PANEL = "ccn string, snapshot_date date, state string, quality_star double, survey_star double, owner_count long, any_financial_owner boolean"


def some_panel(seed):
    pick = random.Random(seed)
    rows = []
    for k in range(50):
        for date in DATES:
            if pick.random() < 0.7:
                count = pick.choice([0, 1, 3])
                stars = [pick.choice([None, 2.0, 4.5]) for _ in range(2)]
                rows.append((f"{k:06}", date, pick.choice(["MS", "AL", None]), *stars, count, count > 0 and pick.random() < 0.5))
    return rows


def test_exits_by_ownership(spark):
    rows = some_panel(1)
    kind = lambda r: "unknown" if not r[5] else "financial" if r[6] else "other"
    expected, survival = {}, Counter()
    for date in DATES[:-1]:
        for name in ("financial", "other", "unknown"):
            here = [r[0] for r in rows if r[1] == date and kind(r) == name]
            gone = sum(not any(r[0] == c and r[1] > date for r in rows) for c in here)
            survival[name] = survival.get(name, 1) * (1 - gone / len(here))
            expected[name, date] = (len(here), gone, gone / len(here), survival[name])
    found = market.agency_survival(spark.createDataFrame(rows, PANEL)).collect()
    assert {(r.ownership, r.snapshot_date): tuple(r)[2:] for r in found} == {k: pytest.approx(v) for k, v in expected.items()}
    assert sum(r.exits for r in found) == len({r[0] for r in rows}) - sum(r[1] == DATES[-1] for r in rows)


def test_shares_of_competitors(spark):
    rows = some_panel(2)
    # One firm holds half of all agencies.
    firm = lambda ccn: "000000" if int(ccn) % 2 else f"{int(ccn) // 6:06}"
    clusters = [(d, f"{k:06}", firm(f"{k:06}"), 9) for k in range(60) for d in DATES]
    expected = {}
    for place in {(r[2], r[1]) for r in rows if r[5]}:
        held = Counter(firm(r[0]) for r in rows if r[5] and (r[2], r[1]) == place).values()
        total = sum(held)
        expected[place] = (total, len(held), max(held) / total, sum((h / total) ** 2 for h in held))
    frame = spark.createDataFrame(clusters, "snapshot_date date, ccn string, cluster_id string, cluster_size long")
    found = market.market_concentration(spark.createDataFrame(rows, PANEL), frame).collect()
    assert {(r.state, r.snapshot_date): tuple(r)[2:] for r in found} == {k: pytest.approx(v) for k, v in expected.items()}


def test_days_under_financial_owners(spark):
    rows = some_panel(3)
    day = lambda m, d: dt.date(2030, m, d)
    periods = [
        (DATES[0], 1, "QPC", dt.date(2029, 11, 1), day(1, 10)),
        (DATES[1], 2, "QPC", day(3, 1), day(9, 30)),
        (DATES[1], 1, "QPC", day(1, 1), day(4, 2)),
        (DATES[2], 1, "QPC", day(5, 1), day(4, 1)),
        (DATES[2], 2, "QPC", day(2, 1), None),
        (DATES[3], 1, "QPC", day(1, 2), day(12, 31)),
        (DATES[3], 1, "SRV", day(7, 2), day(7, 2)),
    ]
    chosen = {(DATES[0], "quality_star"): periods[0], (DATES[1], "quality_star"): periods[2]}
    chosen |= {(DATES[3], "quality_star"): periods[5], (DATES[3], "survey_star"): periods[6]}
    expected = {}
    for row in rows:
        for outcome, rating in zip(("quality_star", "survey_star"), row[3:5], strict=True):
            if rating is None:
                continue
            if (row[1], outcome) not in chosen:
                expected[row[0], row[1], outcome] = (rating, *[None] * 5)
                continue
            start, end = chosen[row[1], outcome][3:]
            days = [start + dt.timedelta(k) for k in range((end - start).days + 1)]
            last = [max((r for r in rows if r[0] == row[0] and r[5] and r[1] <= d), key=lambda r: r[1], default=None) for d in days]
            expected[row[0], row[1], outcome] = (rating, start, end, len(days), sum(r is not None for r in last), sum(r is not None and r[6] for r in last))
    frame = spark.createDataFrame(periods, "snapshot_date date, row_ordinal long, measure_code string, period_start date, period_end date")
    found = market.ownership_exposure(spark.createDataFrame(rows, PANEL), frame).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected
