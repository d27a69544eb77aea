"""Removing long passages that stand in more than one place.

Every string of ``length`` bytes that starts in two places, in one document or
in two, is a repeat, and all bytes that repeats cover are removed.

The index is a logarithmic family of suffix arrays. A new batch of documents
gets a suffix array of its own, is scanned against the arrays already there for
suffixes that begin alike, and arrays of equal rank are merged, so that few are
left to scan.

The arrays are sparse. Of every ``length`` bytes only the suffix whose first
bytes hash lowest is kept (its *anchor*), which depends on nothing but those
bytes, so that equal strings keep equal suffixes. An array is sorted by the
hash of its suffixes' first bytes: equal beginnings are neighbours, which is
all that the scan needs. An anchor also knows the stretch of text that it
speaks for, the strings that chose it, by another hash.

Where a whole stretch is found again, all its strings are repeats. Where only
its beginning is, near the end of a repeated passage, every string of it is
looked up. Texts are compared by 64-bit hashes.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .shared import saved
from .words import CHUNK_BYTES, CODES, chunks, mix

LENGTH = 200
# First bytes of a suffix that tell it from others. Shorter heads recur in many
# common lines and have to be looked into; longer ones need more suffixes.
HEAD = 120
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@functools.lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base, dtype=np.uint64)]), dtype=np.uint64)


class Rolled:
    """Hashes of any stretch of some bytes, each in a few operations."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(21, int(len(data)).bit_length())
        self.back = _powers(int(BACK), size)
        terms = CODES[data] * _powers(int(STEP), size)[: len(data)]
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    span, low = 1, values
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH):
    """Kept suffixes of the texts in a chunk.

    Returns arrays (text number, first string, last string, hash of the
    suffix's first bytes, hash of the stretch). Strings are named by their
    start in the text; a text shorter than ``length`` has none.
    """
    head = min(HEAD, length)
    none = np.array([], np.int64)
    if len(data) < length:
        return none, none, none, none, none
    rolled = Rolled(data)
    places = np.arange(len(data) - head + 1)
    heads = rolled.hashes(places, places + head)
    bits = np.uint64(int(len(data)).bit_length())
    ranked = (heads >> bits << bits) | places.astype(np.uint64)
    chosen = (_lowest(ranked, length - head + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    sizes = np.diff(offsets)
    whole = np.flatnonzero(sizes >= length)
    counts = sizes[whole] - length + 1
    text = np.repeat(whole, counts)
    strings = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[text]
    if not len(strings):
        return none, none, none, none, none
    own = chosen[strings]
    fresh = np.concatenate([[True], (own[1:] != own[:-1]) | (text[1:] != text[:-1])])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(strings)) - 1
    start, end, anchor = strings[first], strings[last], own[first]
    stretch = mix(rolled.hashes(start, end + length) + (anchor - start).astype(np.uint64))
    at = offsets[text[first]]
    return text[first], start - at, end - at, heads[anchor].view(np.int64), stretch.view(np.int64)


def anchors_in_parts(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, part: int = CHUNK_BYTES):
    """The same kept suffixes, those of a long text some megabytes at a time.

    The last stretch of a part may go on in the next, which starts with it.
    """
    start = 0
    while len(offsets) == 2 and len(data) - start > part:
        text, first, last, *hashes = anchors(data[start : start + part], np.array([0, part]), length)
        yield text[:-1], first[:-1] + start, last[:-1] + start, *[h[:-1] for h in hashes]
        start += int(first[-1])
    text, first, last, *hashes = anchors(data[start:], np.maximum(offsets - start, 0), length)
    yield text, first + start, last + start, *hashes


def string_hashes(text: np.ndarray, starts: np.ndarray, length: int, part: int = CHUNK_BYTES) -> np.ndarray:
    """Hashes of the strings at the sorted ``starts``, worked out for some megabytes of text at a time."""
    found = [np.array([], np.uint64)]
    for at in range(0, len(text), part):
        own = starts[slice(*np.searchsorted(starts, [at, at + part]))] - at
        if len(own):
            found.append(Rolled(text[at : at + part + length]).hashes(own, own + length))
    return np.concatenate(found)


def _suffixes(length: int):
    """Rows (id, first, last, head, stretch) of the kept suffixes of (id, text) rows."""

    def keep(batches):
        for batch in batches:
            done = 0
            for data, offsets in chunks(batch.column(1)):
                for text, *columns in anchors_in_parts(data, offsets, length):
                    ids = batch.column(0).take(pa.array(text + done))
                    yield pa.RecordBatch.from_arrays(
                        [ids, *[pa.array(c, pa.int64()) for c in columns]], ["id", "first", "last", "head", "stretch"]
                    )
                done += len(offsets) - 1

    return keep


def suffixes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Kept suffixes of (id, text) rows, the text being binary."""
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(_suffixes(length), f"id {kind}, first long, last long, head long, stretch long")


class SuffixIndex:
    """Suffix arrays of ranks 0, 1, 2, ...; an array of rank r holds 2 to the r batches."""

    def __init__(self) -> None:
        self.arrays: list[tuple[int, DataFrame]] = []
        self.recurring: list[DataFrame] = []

    def add(self, batch: DataFrame) -> None:
        """Index the suffixes of a new batch and note the beginnings that it shares or repeats."""
        while len(self.arrays) > 1 and self.arrays[-1][0] == self.arrays[-2][0]:
            (rank, newer), (_, older) = self.arrays.pop(), self.arrays.pop()
            self.arrays.append((rank + 1, self._array(older.union(newer))))
        array = self._array(batch.select("head", "stretch", F.lit(False).alias("again")))
        for _, older in self.arrays:
            self.recurring.append(saved(array.join(older.select("head"), "head", "left_semi").select("head"), "shared-heads"))
        within = array.groupBy("head").agg(F.count("*").alias("stretches"), F.max("again").alias("again"))
        self.recurring.append(saved(within.where("again or stretches > 1").select("head"), "shared-heads"))
        self.arrays.append((0, array))

    @staticmethod
    def _array(rows: DataFrame) -> DataFrame:
        """One row for each beginning and stretch, in order; ``again`` if it stands in several places."""
        merged = rows.groupBy("head", "stretch").agg((F.max("again") | (F.count("*") > 1)).alias("again"))
        return saved(merged.sortWithinPartitions("head"), "suffix-array")

    def matches(self) -> DataFrame:
        """(head, stretch, again, mixed) of all suffixes whose beginning recurs.

        ``mixed`` marks a beginning that is followed by different stretches.
        """
        heads = functools.reduce(DataFrame.union, self.recurring).distinct()
        rows = functools.reduce(DataFrame.union, [array for _, array in self.arrays]).join(heads, "head", "left_semi")
        merged = rows.groupBy("head", "stretch").agg((F.max("again") | (F.count("*") > 1)).alias("again"))
        stretches = saved(merged, "recurring-stretches")
        mixed = stretches.groupBy("head").agg((F.count("*") > 1).alias("mixed"))
        return saved(stretches.join(mixed, "head"), "suffix-matches")


@F.arrow_udf(T.BinaryType())
def _pack(texts: pa.Array) -> pa.Array:
    """Length and zstd-compressed bytes of each text, to halve what a shuffle writes."""
    codec = pa.Codec("zstd")
    raw = [t.as_py() or b"" for t in texts]
    return pa.array([len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True) for t in raw], pa.binary())


def _unpack(packed: bytes) -> bytes:
    size = int.from_bytes(packed[:8], "little")
    return pa.Codec("zstd").decompress(packed[8:], size, asbytes=True) if size else b""


def _strings(length: int):
    """Rows (id, start, string hash) of the strings in the given spans of each text."""

    def rows(parts):
        ids, starts, found = zip(*parts, strict=True)
        return pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.repeat(i, len(s)) for i, s in zip(ids, starts, strict=True)]),
                pa.array(np.concatenate(starts)),
                pa.array(np.concatenate(found).view(np.int64)),
            ],
            ["id", "start", "string"],
        )

    def look_up(batches):
        parts, held = [], 0
        for batch in batches:
            for doc, packed, spans in zip(*batch.columns, strict=True):
                text = np.frombuffer(_unpack(packed.as_py()), np.uint8)
                starts = np.unique(np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans.as_py()]))
                # Rows that share an id share their spans, which may lie beyond a shorter text.
                starts = starts[starts + length <= len(text)]
                parts.append((doc, starts, string_hashes(text, starts, length)))
                held += len(starts)
                if held > 200_000:
                    yield rows(parts)
                    parts, held = [], 0
        if parts:
            yield rows(parts)

    return look_up


def kept_bytes(text: bytes, spans: list[tuple[int, int]], length: int) -> tuple[bytes, list[tuple[int, int]]]:
    """``text`` without the bytes of the strings that start in ``spans``, and the removed runs."""
    runs: list[list[int]] = []
    for first, last in sorted(spans):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last + length)
        else:
            runs.append([first, last + length])
    kept, at = [], 0
    for start, end in runs:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), [(a, b) for a, b in runs]


def _remover(length: int):
    @F.arrow_udf("struct<text: binary, n_bytes: bigint, removed: array<struct<start: bigint, end: bigint>>>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for packed, found in zip(texts, spans, strict=True):
            text = _unpack(packed.as_py())
            kept, runs = kept_bytes(text, [(s["first"], s["last"]) for s in found.as_py() or []], length)
            rows.append({"text": kept, "n_bytes": len(text), "removed": [{"start": a, "end": b} for a, b in runs]})
        run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("text", pa.binary()), ("n_bytes", pa.int64()), ("removed", pa.list_(run))]))

    return remove.asNondeterministic()


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, batches: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every repeated string of ``length`` bytes out of the texts.

    Returns (id, result) with ``result`` holding the remaining ``text`` as
    bytes, ``n_bytes`` of the input, and the ``removed`` runs (end exclusive).
    The documents enter the index in ``batches`` parts; the result is the same
    for any number.

    A NULL text is empty; texts shorter than ``length`` stay as they are. Ids
    must be unique: rows that repeat an id are cut as if each had the repeats
    of all. Rows without an id share one in that sense.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    index = SuffixIndex()
    for part in range(batches):
        index.add(suffixes(rows.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == part), length))
    matches = index.matches()
    found = saved(suffixes(rows, length).join(matches, ["head", "stretch"]), "repeated-stretches")

    # Ends of repeated passages: single strings decide. One copy speaks for a stretch with several.
    one = F.min(F.struct("id", "first", "last")).alias("one")
    edges = (
        found.where("mixed")
        .groupBy("head", "stretch")
        .agg(one)
        .groupBy("one.id")
        .agg(F.collect_list(F.struct("one.first", "one.last")).alias("spans"))
        .withColumnRenamed("id", "_id")
    )
    packed = rows.select("id", _pack("text").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    strings = saved(
        packed.join(edges, F.col("id").eqNullSafe(F.col("_id"))).select("id", "text", "spans").mapInArrow(
            _strings(length), f"id {kind}, start long, string long"
        ),
        "edge-strings",
    )
    twice = saved(strings.groupBy("string").count().where("count > 1").select("string"), "repeated-strings")
    single = strings.join(twice, "string").select("id", F.struct(F.col("start").alias("first"), F.col("start").alias("last")).alias("span"))
    spans = found.where("again").select("id", F.struct("first", "last").alias("span")).union(single)
    cuts = spans.groupBy("id").agg(F.collect_list("span").alias("spans")).withColumnRenamed("id", "_id")
    return packed.join(cuts, F.col("id").eqNullSafe(F.col("_id")), "left").select(
        "id", _remover(length)("text", "spans").alias("result")
    )


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of what remains."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select(
        F.col("id").alias("doc_id"),
        F.col("result.n_bytes").alias("n_bytes"),
        (F.col("result.n_bytes") - F.octet_length("result.text")).cast("long").alias("n_removed"),
        F.size("result.removed").cast("long").alias("n_spans"),
        F.sha2("result.text", 256).alias("kept_sha256"),
    )
