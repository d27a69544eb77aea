"""Revisions, the ownership effect and owners against their peers. All rows are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapshot_panel.operators import research
from snapshot_panel.operators.panel import PANEL_COLUMNS

DATES = [dt.date(2030, m, 2) for m in (1, 4, 7, 10)]
KINDS = "ccn string, snapshot_date date, state string, quality_star double, survey_star double, owner_count long, any_financial_owner boolean"


def test_revised_rows(spark):
    row = lambda ccn, date, **values: {c: None for c in PANEL_COLUMNS} | {"ccn": ccn, "snapshot_date": date, "owner_count": 1} | values
    schema = KINDS + ", " + ", ".join(f"{c} string" for c in PANEL_COLUMNS if c not in KINDS)
    old = [row("1", DATES[0]), row("2", DATES[0]), row("3", DATES[0], state="MS"), row("5", DATES[0], quality_star=2.0)]
    new = [row("1", DATES[0]), row("3", DATES[0], state="ms", quality_star=4.0), row("4", DATES[0]), row("4", DATES[3]), row("5", DATES[0])]
    frames = [spark.createDataFrame([tuple(r[f.split()[0]] for f in schema.split(", ")) for r in rows], schema) for rows in (old, new)]
    found = research.panel_revisions(*frames, "2030-04-15 00:00:00").collect()
    assert sorted((r.ccn, r.change, r.changed_columns) for r in found) == [
        ("2", "removed", []), ("3", "changed", ["quality_star", "state"]), ("4", "added", []), ("5", "changed", ["quality_star"])
    ]
    assert research.panel_revisions(frames[1], frames[1], "2031-01-01").isEmpty()


def some_panel(seed):
    pick = random.Random(seed)
    rows = []
    for k in range(40):
        for date in DATES:
            if pick.random() < 0.8:
                stars = [pick.choice([None, 1.0, 2.5, 3.0, 4.5]) for _ in range(2)]
                rows.append((f"{k:06}", date, pick.choice(["MS", "AL", None]), *stars, pick.choice([0, 1, 2, 5]), pick.random() < 0.4))
    return rows


def direct_fit(rows, outcome):
    """Least squares with a column for every agency and date."""
    used = [r for r in rows if r[5] > 0 and r[outcome] is not None]
    agencies, dates = (sorted({r[k] for r in used}) for k in (0, 1))
    effects = np.array([[r[0] == a for a in agencies] + [r[1] == d for d in dates] for r in used], float)
    flag, stars = (np.array([float(r[k]) for r in used]) for k in (6, outcome))
    rest = lambda v: v - effects @ np.linalg.lstsq(effects, v, rcond=None)[0]
    r, y = rest(flag), rest(stars)
    estimate = r @ y / (r @ r)
    part = r * (y - estimate * r)
    clusters = [part[[u[0] == a for u in used]].sum() ** 2 for a in agencies]
    return estimate, np.sqrt(sum(clusters)) / (r @ r), len(used), len(agencies)


def test_effect_equals_a_direct_fit(spark):
    rows = some_panel(1)
    found = {r.outcome: tuple(r)[1:] for r in research.ownership_effect_estimate(spark.createDataFrame(rows, KINDS)).collect()}
    assert found["quality_star"] == pytest.approx(direct_fit(rows, 3))
    assert found["survey_star"] == pytest.approx(direct_fit(rows, 4))


def test_effect_that_the_data_leave_open(spark):
    panel = spark.createDataFrame(some_panel(2), KINDS).withColumn("any_financial_owner", F.col("ccn") < "000020")
    rated = panel.withColumn("survey_star", F.lit(None).cast("double"))
    found = {r.outcome: r for r in research.ownership_effect_estimate(rated).collect()}
    assert found["quality_star"].estimate is None and found["quality_star"].std_error is None
    assert found["quality_star"].observations > 0
    assert tuple(found["survey_star"]) == ("survey_star", None, None, 0, 0)


def test_owners_against_their_peers(spark):
    pick = random.Random(4)
    rows = some_panel(3)
    links = [(pick.choice(["big", "A", "B", "C", None]), f"{pick.randrange(44):06}", pick.choice(DATES)) for _ in range(200)]
    panel = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    expected = {}
    for owner, date in {(o, d) for o, _, d in links if o}:
        held = {c for o, c, d in links if (o, d) == (owner, date) and (c, d) in panel}
        stars = {c: panel[c, date] for c in held if panel[c, date][1] is not None}
        peers = {c: [s for (p, d), (state, s) in panel.items() if d == date and state == stars[c][0] and s is not None and p not in held] for c in stars}
        means = [np.mean(p) for p in peers.values() if p]
        if held:
            own = np.mean([s for _, s in stars.values()]) if stars else None
            expected[owner, date] = (len(held), len(stars), own, np.mean(means) if means else None)
    linked = spark.createDataFrame(links, "owner_id string, ccn string, snapshot_date date")
    found = research.owner_quality_comparison(linked, spark.createDataFrame(rows, KINDS)).collect()
    assert {(r.owner_id, r.snapshot_date): tuple(r)[2:] for r in found} == {k: pytest.approx(v) for k, v in expected.items()}
