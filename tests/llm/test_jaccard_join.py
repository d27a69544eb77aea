import random

import numpy as np
import pytest

from snapshot_panel.llm import jaccard_join
from snapshot_panel.llm.components import components


def grouped(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[k : k + n]) for k in range(max(len(words) - n, 0) + 1)} if words else set()


def varied(pick, count):
    """Texts of many lengths, each with copies that differ in up to a few words."""
    docs = []
    while len(docs) < count:
        base = [pick.choice("abcdefghijklmnopqrstuvwxyz") + str(pick.randrange(40)) for _ in range(pick.choice([1, 2, 4, 9, 15, 40, 90, 200]))]
        for _ in range(pick.choice([1, 1, 3, 8])):
            text = list(base)
            for _ in range(pick.randrange(4)):
                text[pick.randrange(len(text))] = f"Z{pick.randrange(99)}"
            docs.append(" ".join(text))
    return docs[:count]


@pytest.mark.parametrize(("words_each", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_same_components_as_comparing_all_pairs(spark, words_each, percent):
    texts = [*varied(random.Random(percent), 250), "", None, " \t"]
    sets = {k: shingles(t, words_each) for k, t in enumerate(texts)}
    links = [
        (a, b)
        for a in sets
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as node", "2 as key")
    found = jaccard_join.similar_sets(docs, words_each, percent).collect()
    assert {r.id: r.n_shingles for r in found} == {k: len(s) for k, s in sets.items()}
    assert {r.id: r.component_id for r in found} == grouped(links, sets)


def test_every_allocation_meets_the_pigeonhole_bound():
    for size in [*range(1, 200), 5000]:
        for n_sets in (1, 1000, 10**9):
            band = jaccard_join.band_of(size)
            double, single = jaccard_join.allocate(band, n_sets, 80)
            assert 2 * double + single > jaccard_join.most_differences(band[1] + 100 * band[1] // 80, 80)


@pytest.mark.parametrize("percent", [60, 80, 90])
@pytest.mark.parametrize("fills_few", [False, True])
def test_similar_sets_share_an_index_key(monkeypatch, percent, fills_few):
    """Also sets of different bands, and sets that fill too few segments."""
    if fills_few:
        monkeypatch.setattr(jaccard_join, "filled_segments", lambda band, percent: 1 + band[1] // 20)
    draw = np.random.default_rng(percent)
    for size in [*range(1, 60), 90, 250, 700] * 8:
        one = np.unique(draw.integers(0, 2**63, size).astype(np.uint64))
        lost = int(draw.integers(0, size))
        new = np.unique(draw.integers(0, 2**63, int(draw.integers(0, 1 + size // 3))).astype(np.uint64))
        other = np.unique(np.concatenate([one[lost * (100 - percent) // 100 :], new]))
        common = len(np.intersect1d(one, other))
        plan = {b: jaccard_join.allocate(b, 10**5, percent) for b in map(jaccard_join.band_of, (len(one), len(other)))}
        keys = [np.concatenate(list(jaccard_join.index_keys(s, plan, percent))) for s in (one, other)]
        if 100 * common >= percent * (len(one) + len(other) - common):
            assert np.intersect1d(*keys).size


def test_repeated_and_missing_ids(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (3, "A b c d e f"), (9, "other words"), (None, None)]
    found = jaccard_join.similar_sets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.id, r.component_id) for r in found.collect()), key=str) == sorted(
        [(7, 3), (7, 3), (None, 3), (3, 3), (9, 9), (None, None)], key=str
    )
    assert jaccard_join.similar_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_another_text_under_an_id_lends_it_no_links(spark):
    rows = [(1, "a b c d e f g"), (1, "p q r s t u v"), (2, "a b c d e f g h"), (3, "p q r s t u v w"), (4, "k l m n o")]
    found = jaccard_join.similar_sets(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80)
    assert {(r.id, r.component_id) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (4, 4)}


def test_components_of_chains_stars_and_noise(spark):
    pick = random.Random(8)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)]
    links += [(pick.randrange(200, 400), pick.randrange(200, 400)) for _ in range(90)] + [(500, 500)]
    nodes = {n for a, b in links for n in (a, b) if a != b}
    frame = spark.createDataFrame([*links, (None, 4)], "x long, y long")
    assert {r.node: r.component for r in components(frame).collect()} == grouped([p for p in links if p[0] != p[1]], nodes)


@pytest.mark.parametrize("edits", [2, 5, 12])
def test_large_groups_are_compared_in_blocks(spark, monkeypatch, edits):
    """From families whose blocks link at once to families that stay in many parts."""
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", 3)
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    pick = random.Random(12)
    base = [f"w{k}" for k in range(60)]
    texts = []
    for _ in range(70):
        text = list(base)
        for _ in range(pick.randrange(edits)):
            text[pick.randrange(60)] = f"z{pick.randrange(999)}"
        texts.append(" ".join(text))
    sets = {k: shingles(t, 3) for k, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    found = jaccard_join.similar_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 90)
    assert {r.id: r.component_id for r in found.collect()} == grouped(links, sets)
