import random
import re

from snapshot_panel.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        other = words(passage)
        size = min(window, len(other))
        for k in range(len(other) - size + 1) if size else ():
            for at in range(len(own) - size + 1):
                if own[at : at + size] == other[k : k + size]:
                    hit.update(range(at, at + size))
                    if item is not None:
                        found.add(str(item))
    return len(own), len(hit), sorted(found)


def check(spark, docs, items, **options):
    found = decontaminate.find_test_passages(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as found", "2 as doc"),
        spark.createDataFrame(items, "item_id long, text string"),
        window=4,
        **options,
    ).select("doc.text", "found", decontaminate.hit_words().alias("hit"))
    rows = found.collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert (row.found.n_words, row.hit, row.found["items"]) == expected(row.text, items, 4)


def test_same_hits_as_direct_comparison(spark):
    pick = random.Random(3)
    text = lambda n: " ".join(pick.choice(["a", "B", "c1", "é", "d-d"]) for _ in range(n))
    items = [(k, text(pick.randrange(12))) for k in range(12)] + [(3, "a b"), (None, "c1 c1 c1"), (99, None), (100, "?!")]
    docs = [(k, text(pick.randrange(60))) for k in range(80)] + [(1, None), (1, ""), (None, "a B c1 é " * 2000)]
    check(spark, docs, items)
    check(spark, docs[:20], items, block_bytes=30)


def test_nothing_to_look_for_or_in(spark):
    check(spark, [(1, "a b c d")], [])
    check(spark, [], [(1, "a b")])
