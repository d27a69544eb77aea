"""Finding passages of test sets in documents with Wu-Manber search over words.

Every run of 13 words of a test item is a search string (a shorter item is one
string itself). For each string length a shift table says how far the search
may jump when it sees a given pair of words: usually the whole string length,
so most words are never looked at. Where the pair ends some string, the hash of
the words up to there selects a bucket, whose strings are compared word by word.

The test items are read in blocks of bounded size, and each block is searched
in all documents.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

WINDOW = 13
BLOCK_BYTES = 8_000_000

# Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text; none for None."""
    return text.translate(_TO_WORDS).split() if text else []


class PhraseSearch:
    """Wu-Manber tables for all search strings of one length.

    The strings stay in the list of all items' words, and a string is named by
    its place there. Shifts and buckets are flat arrays indexed by hashes: two
    pairs of words in one cell only make a jump shorter.
    """

    def __init__(self, length: int, items: list[tuple[object, list[bytes]]]):
        self.length, self.block = length, min(2, length)
        self.words = [word for _, words in items for word in words]
        self.ids = [item for item, _ in items]
        self.starts = [0, *accumulate(len(words) for _, words in items)]
        self.mask = (1 << (4 * len(self.words)).bit_length()) - 1
        self.shift = bytearray([min(length - self.block + 1, 255)]) * (self.mask + 1)
        self.heads = array("i", [-1]) * (self.mask + 1)
        self.following = array("i", [-1]) * len(self.words)
        self.also_in: dict[int, set] = {}
        for item, first, end in zip(self.ids, self.starts[:-1], self.starts[1:], strict=True):
            self._add(item, first, end)

    def _cell(self, words: list[bytes]) -> int:
        return hash(tuple(words)) & self.mask

    def _add(self, item, first: int, end: int) -> None:
        for stop in range(first + self.block, end + 1):
            cell = self._cell(self.words[stop - self.block : stop])
            self.shift[cell] = min(self.shift[cell], max(first + self.length - stop, 0))
        for start in range(first, end - self.length + 1):
            phrase = self.words[start : start + self.length]
            known = self._place(phrase)
            if known < 0:
                cell = self._cell(phrase)
                self.following[start], self.heads[cell] = self.heads[cell], start
            elif known < first:
                self.also_in.setdefault(known, set()).add(item)

    def _place(self, phrase: list[bytes]) -> int:
        """Where the words of the items hold ``phrase`` as a search string; -1 if nowhere."""
        place = self.heads[self._cell(phrase)]
        while place >= 0 and self.words[place : place + self.length] != phrase:
            place = self.following[place]
        return place

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(start, items) of every place where a search string stands."""
        end = self.length
        while end <= len(words):
            if step := self.shift[self._cell(words[end - self.block : end])]:
                end += step
                continue
            start = end - self.length
            place = self._place(words[start:end])
            if place >= 0:
                yield start, {self.ids[bisect_right(self.starts, place) - 1], *self.also_in.get(place, ())}
            end += 1


@lru_cache(maxsize=1)
def phrase_tables(items: tuple[tuple, ...], window: int = WINDOW) -> list[PhraseSearch]:
    """Search tables for (id, text bytes) items; an item without words gives no string.

    A Python worker keeps the last tables for its next tasks.
    """
    by_length, same = defaultdict(list), {}
    for item, text in items:
        if words := [same.setdefault(word, word) for word in words_of(text)]:
            by_length[min(window, len(words))].append((item, words))
    return [PhraseSearch(length, own) for length, own in by_length.items()]


def _blocks(items: DataFrame, size: int) -> Iterator[list[tuple]]:
    """The items in lists of about ``size`` bytes of text, one at a time on the driver."""
    block, held = [], 0
    for item, text in items.toLocalIterator():
        block.append((item, bytes(text or b"")))
        held += len(text or b"")
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def _scanner(block: tuple[tuple, ...], window: int):
    """A column function that adds one block's findings to those of earlier blocks."""

    def search(tables: list[PhraseSearch], text: bytes | None, hits: list[dict], items: list[str]) -> dict:
        words = words_of(text)
        spans, names = [(s["start"], s["end"]) for s in hits], set(items)
        for table in tables:
            for start, ids in table.occurrences(words):
                spans.append((start, start + table.length))
                names.update(ids)
        names.discard(None)
        return {"n_words": len(words), "hits": merged(spans), "items": sorted(names)}

    @F.arrow_udf("struct<n_words: bigint, hits: array<struct<start: int, end: int>>, items: array<string>>")
    def scan(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        tables = phrase_tables(block, window)
        for columns in batches:
            yield pa.array([search(tables, *(v.as_py() for v in row)) for row in zip(*columns, strict=True)], FOUND)

    return scan.asNondeterministic()


def merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping or touching spans joined, in order."""
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def find_test_passages(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mark the words of each document that lie inside a test passage.

    Returns (doc, found): ``doc`` is a struct of the document's own columns,
    ``found`` holds ``n_words``, ``hits`` (merged word spans, end exclusive)
    and ``items`` (ids as strings, sorted). Documents are never shuffled.

    NULL and empty texts have no words and no hits. Repeated items count once
    by id; an item without an id marks words but is not listed. Repeated
    documents are each searched. Without any items nothing is hit.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.expr(
            "named_struct('n_words', 0L, 'hits', cast(array() as array<struct<start: int, end: int>>),"
            " 'items', cast(array() as array<string>))"
        ).alias("found"),
    )
    text = F.col(f"doc.`{text_col}`").cast("binary")
    bench = items.select(F.col(f"`{item_id}`").cast("string"), F.col(f"`{item_text}`").cast("binary"))
    searched = False
    for block in _blocks(bench, block_bytes):
        rows = rows.select("doc", _scanner(tuple(block), window)(text, F.col("found.hits"), F.col("found.items")).alias("found"))
        searched = True
    if not searched:
        rows = rows.select("doc", _scanner((), window)(text, F.col("found.hits"), F.col("found.items")).alias("found"))
    return rows


def hit_words() -> F.Column:
    """How many words lie inside the spans of ``found``."""
    return F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated(share: int = 20) -> F.Column:
    """Whether at least one word in ``share`` stands in a test passage."""
    return (hit_words() > 0) & (share * hit_words() >= F.col("found.n_words"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside test passages, and the test items found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_test_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc.doc_id",
        F.col("found.n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
