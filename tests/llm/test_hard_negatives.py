import math

import numpy as np
import pytest

from snapshot_panel.llm import hard_negatives

SCHEMA = "id long, label int, vector array<double>"


def by_comparison(rows, every=10, positives=5, negatives=3):
    """Hard negatives from the scores of all pairs."""
    width = max(len(v) for *_, v in rows)
    whole = {i: (label, [math.floor(256 * x) for x in v] + [0] * (width - len(v))) for i, label, v in rows}
    found = []
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scores = sorted((-sum(map(int.__mul__, vector, v)), i, other == label) for i, (other, v) in whole.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2]][:positives]:
            fit = [s for s in scores if not s[2] and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            found += [(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(fit, 1)]
    return sorted(found)


def clustered(n, width, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, width))
    kinds = draw.integers(0, 12, n)
    vectors = centres[kinds] + 0.6 * draw.normal(size=(n, width))
    vectors[: n // 5] = np.round(vectors[: n // 5])
    labels = np.where(draw.random(n) < 0.8, kinds % 4, draw.integers(0, 4, n))
    return [(k, int(label), v.tolist()) for k, (label, v) in enumerate(zip(labels, vectors, strict=True))]


@pytest.mark.parametrize(("width", "block"), [(33, 1 << 14), (8, 40), (2, 40)])
def test_same_negatives_as_scoring_all_pairs(spark, monkeypatch, width, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block // 4)
    rows = clustered(400, width, width)
    rows += [(1000 + k, label, v) for k, (_, label, v) in enumerate(rows[:30])]  # ties
    rows += [(2000, 1, [0.5]), (2010, 2, [0.0] * width), (2020, 9, [1.0] * width), (2030, 3, [])]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "id % 10 = 0").collect()
    assert sorted(map(tuple, found)) == by_comparison(rows)


def test_rows_that_take_no_part(spark):
    rows = clustered(60, 5, 1)
    bad = [(100, None, [1.0] * 5), (110, 1, None), (120, 1, [1.0, None]), (130, 1, [float("nan")]), (140, 1, [float("-inf")]), (None, 1, [9.0])]
    frame = spark.createDataFrame([*rows, *bad, *rows[:9]], SCHEMA).selectExpr("*", "1 as rank", "2 as one")
    assert sorted(map(tuple, hard_negatives.hard_negatives(frame, "id % 10 = 0").collect())) == by_comparison(rows)
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), "id % 10 = 0").count() == 0


def test_summaries_bound_every_score():
    draw = np.random.default_rng(3)
    vectors = np.floor(256 * draw.normal(size=(200, 37)))
    for segments in (1, 4, 16, 64):
        marks = hard_negatives.summaries(vectors, segments)
        for k in range(20):
            low, high = hard_negatives.bounds(marks[k], marks)
            scores = vectors @ vectors[k]
            assert (low <= scores).all() and (scores <= high).all()


def test_large_components_are_scored_exactly(spark):
    rows = [(0, 1, [3e6, 1.0]), (1, 1, [3e6, 2.0]), (2, 2, [2e6, 5.0]), (3, 2, [2e6, 5.00390625])]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "id = 0").collect()
    assert sorted(map(tuple, found)) == [r for r in by_comparison(rows) if r[0] == 0]
