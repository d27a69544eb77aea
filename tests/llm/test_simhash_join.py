import random

import pytest
import xxhash

from snapshot_panel.llm import simhash_join

from .test_jaccard_join import grouped, varied


def plain_fingerprint(text, each):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + each]), 42) for k in range(max(len(words) - each, 0) + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def close(marks, distance):
    return [(a, b) for a in range(len(marks)) for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= distance]


@pytest.mark.parametrize(("words_each", "distance"), [(4, 4), (1, 12), (5, 0)])
def test_same_components_as_comparing_all_pairs(spark, words_each, distance):
    texts = [*varied(random.Random(distance), 200), "", None, " \t", "É é", "x" * 3000]
    marks = [plain_fingerprint(t, words_each) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as node", "2 as id")
    found = {r.id: r for r in simhash_join.near_duplicates(docs, words_each, distance).collect()}
    assert {k: r.fingerprint % 2**64 for k, r in found.items()} == dict(enumerate(marks))
    assert {k: r.component_id for k, r in found.items()} == grouped(close(marks, distance), range(len(texts)))


def scattered(pick, families, members, flips):
    marks = set()
    for _ in range(families):
        centre = pick.getrandbits(64)
        for _ in range(members):
            mark = centre
            for _ in range(pick.randrange(flips + 1)):
                mark ^= 1 << pick.randrange(64)
            marks.add(mark)
    return sorted(marks)


@pytest.mark.parametrize(("crowd", "block"), [(64, 1 << 14), (3, 16)])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, crowd, block):
    """With small limits nearly all cells are crowded and families fill many blocks."""
    monkeypatch.setattr(simhash_join, "CROWD", crowd)
    monkeypatch.setattr(simhash_join, "BLOCK", block)
    marks = scattered(random.Random(3), 40, 12, 5) + scattered(random.Random(4), 1, 90, 7)
    signed = [(m - 2**64 if m >= 2**63 else m,) for m in marks]
    links = simhash_join.close_pairs(spark.createDataFrame(signed, "mark long"), 4).collect()
    place = {m: k for k, m in enumerate(marks)}
    found = [(place[r.a % 2**64], place[r.b % 2**64]) for r in links]
    assert all((marks[a] ^ marks[b]).bit_count() <= 4 for a, b in found)
    assert grouped(found, range(len(marks))) == grouped(close(marks, 4), range(len(marks)))


def test_more_fingerprints_get_finer_axes():
    chosen = [simhash_join.best_axes(n, 4) for n in (10, 10**5, 10**7, 10**9)]
    assert chosen == sorted(chosen)
    assert chosen[0] >= 5


def test_repeated_and_missing_ids(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (3, "A b c d e f"), (None, "other words here")]
    found = simhash_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.id, r.component_id) for r in found.collect()), key=str) == [(3, 3), (7, 3), (7, 3), (None, 3), (None, None)]
    assert simhash_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
