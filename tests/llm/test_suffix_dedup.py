import random
from collections import Counter

import numpy as np
import pytest

from snapshot_panel.llm import suffix_dedup


def expected(texts, length):
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = [False] * len(text)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(text, gone, strict=True) if not g), runs))
    return out


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_same_bytes_removed_as_by_direct_search(spark, batches):
    pick = random.Random(batches)
    word = lambda n: "".join(pick.choice("ab é\n") for _ in range(n))
    passages = [word(n) for n in (30, 49, 50, 51, 80, 400)]
    texts = [word(pick.randrange(90)) + pick.choice(passages) + word(pick.randrange(90)) for _ in range(60)]
    texts += [texts[0], texts[0], "a" * 700, "", None, passages[-1] * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as id", "2 as head")
    found = {r.id: r.result for r in suffix_dedup.remove_repeats(docs, length=50, batches=batches).collect()}
    wanted = expected([(t or "").encode() for t in texts], 50)
    assert [(bytes(found[k].text), len(found[k].removed)) for k in range(len(texts))] == wanted


def test_no_documents(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_arrays_are_merged(spark):
    index = suffix_dedup.SuffixIndex()
    for k in range(8):
        docs = spark.createDataFrame([(k, f"{k}" * 300)], "id long, text string").selectExpr("id", "cast(text as binary) text")
        index.add(suffix_dedup.suffixes(docs))
    assert [rank for rank, _ in index.arrays] == [2, 1, 0, 0]


def test_a_copy_without_an_id_still_counts(spark):
    pick = random.Random(7)
    passage, *rest = ("".join(pick.choice("abcdefgh ") for _ in range(260)) for _ in range(5))
    texts = [rest[0] + passage + rest[1], rest[2] + passage + rest[3]]
    rows = [(None, texts[0]), (1, texts[1]), (None, "short"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.id, bytes(r.result.text)) for r in suffix_dedup.remove_repeats(docs, length=200).collect()]
    (cut, _), (other, _) = expected([t.encode() for t in texts], 200)
    assert len(found) == 4 and (None, cut) in found and (1, other) in found


def test_same_bytes_removed_at_the_full_length(spark):
    pick = random.Random(11)
    word = lambda n: "".join(pick.choice("abcdefgh \n") for _ in range(n))
    passages = [word(n) for n in (199, 200, 201, 260, 900)]
    texts = [word(pick.randrange(400)) + pick.choice(passages) + word(pick.randrange(400)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r.result for r in suffix_dedup.remove_repeats(docs).collect()}
    assert [(bytes(found[k].text), len(found[k].removed)) for k in range(len(texts))] == expected([t.encode() for t in texts], 200)


def test_a_long_text_in_parts_keeps_the_same_suffixes():
    text = np.random.default_rng(5).integers(97, 105, 20_000).astype(np.uint8)
    whole = suffix_dedup.anchors(text, np.array([0, len(text)]), 200)
    parts = zip(*suffix_dedup.anchors_in_parts(text, np.array([0, len(text)]), 200, part=1_500), strict=True)
    for column, pieces in zip(whole, parts, strict=True):
        assert np.array_equal(column, np.concatenate(pieces))
    starts = np.arange(0, len(text) - 200, 7)
    hashes = suffix_dedup.Rolled(text).hashes(starts, starts + 200)
    assert np.array_equal(suffix_dedup.string_hashes(text, starts, 200, part=1_500), hashes)
