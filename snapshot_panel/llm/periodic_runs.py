"""Finding stretches of words that repeat with a fixed period.

Crawls hold texts in which a phrase, a table row or half a page is repeated
over and over. A run is a stretch of words in which every word equals the one
``period`` places before, as long as it can be without breaking that.

Periods are searched octave by octave (P to 2P - 1). For each octave a text is
covered with overlapping tiles around every P-th word, so that tiles grow with
the periods they look for and each octave costs the same. A tile is solved by
itself: Z-functions forwards and backwards from its middle word tell, for every
period, how far words keep equalling those one period later. A hash of P words
rules out most tiles beforehand.

Long texts are solved in stretches. What a tile or stretch finds may be a piece
of a longer run; Spark brings the pieces of one text and period together and
stitches those that touch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .shared import saved
from .words import CASED, chunks, hashed_words, mix, text_parts

# Boundaries of at least so many words are solved together.
STRETCH = 1 << 17
MULTIPLIER = 0x9E3779B97F4A7C15


def z_function(s: list) -> list[int]:
    """For every position, how many items from there on equal those from the start."""
    n = len(s)
    z = [0] * n
    low = high = 0
    for i in range(1, n):
        k = min(high - i, z[i - low]) if i < high else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > high:
            low, high = i, i + k
    return z


def tile_matches(words: np.ndarray, middle: int, octave: int) -> list[tuple[int, int, int]]:
    """(period, low, high) around one word: words[low:high] equal those one period later.

    Looks two octaves to either side. A period that only repeats a shorter one is left out.
    """
    reach = 2 * octave
    ahead = z_function(words[middle : middle + 2 * reach].tolist())
    end = min(middle + reach, len(words))
    before = words[max(0, middle - reach) : middle][::-1].tolist()
    behind = z_function([*before, None, *words[max(0, middle - reach) : end][::-1].tolist()])
    multiples = set()
    for d in range(1, min(octave, len(ahead) - 1) + 1):
        if ahead[d] >= d and d not in multiples:
            multiples.update(range(2 * d, min(d + ahead[d], reach) + 1, d))
    return [
        (q, middle - behind[len(before) + 1 + end - middle - q], middle + min(ahead[q], reach))
        for q in range(octave, min(reach, len(ahead)))
        if ahead[q] >= octave and q not in multiples
    ]


def stitched(found: np.ndarray) -> np.ndarray:
    """Rows (period, low, high) with those of one period joined where they touch."""
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, 0] != found[:-1, 0]) | (found[1:, 1] > found[:-1, 2])
    starts = np.flatnonzero(first)
    return np.column_stack([found[starts, :2], np.maximum.reduceat(found[:, 2], starts)])


def matches(words: np.ndarray, longest: int, min_words: int, min_repeats: int) -> Iterator[np.ndarray]:
    """Stretches that equal the words one period later, for all periods, some pieces of longer ones.

    Complete stretches too short for a run are left out.
    """
    powers = np.cumprod(np.full(len(words) + 1, MULTIPLIER, np.uint64))
    inverse = np.cumprod(np.full(len(words) + 1, pow(MULTIPLIER, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1])])
    octave = 1
    while min_repeats * octave <= longest:
        step = max(STRETCH // octave, 8) * octave
        for start in range(0, len(words), step):
            heads = np.arange(start, min(start + step, len(words) - 2 * octave + 1), octave)
            if not len(heads):
                break
            span = np.arange(start, min(heads[-1] + 2 * octave, len(words) - octave + 1))
            hashes = (sums[span + octave] - sums[span]) * inverse[span]
            later = np.zeros(len(heads) * octave, np.uint64)
            later[: len(hashes) - octave] = hashes[octave:]
            alike = (later.reshape(-1, octave) == hashes[:: octave][: len(heads), None]).any(axis=1)
            found = [m for c in heads[alike].tolist() for m in tile_matches(words, c, octave)]
            if found:
                joined = stitched(np.array(found, np.int64))
                period, low, high = joined.T
                cut = (low <= start - octave) | (high >= start + step + octave)
                enough = high - low + period >= np.maximum(min_words, min_repeats * period)
                yield joined[cut | enough]
        octave *= 2


def _pieces(min_words: int, min_repeats: int):
    names = ["a", "b", "period", "low", "high"]

    def solve(batches):
        for batch in batches:
            at = 0
            for data, offsets in chunks(batch.column(2)):
                parts = [hashed_words(part, ends, CASED) for part, ends in text_parts(data, offsets, CASED)]
                words = np.concatenate([w for w, _ in parts])
                bounds = parts[0][1] if len(parts) == 1 else np.array([0, len(words)])
                sizes = np.diff(bounds)
                # Words of different texts never equal each other.
                own = words + np.repeat(mix(np.arange(len(sizes), dtype=np.uint64)), sizes)
                for found in matches(own, int(sizes.max(initial=0)), min_words, min_repeats):
                    text = np.searchsorted(bounds, found[:, 1], "right") - 1
                    rows = pa.array(at + text)
                    low, high = found[:, 1] - bounds[text], found[:, 2] - bounds[text]
                    columns = [batch.column(0).take(rows), batch.column(1).take(rows), found[:, 0], low, high]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
                at += len(sizes)

    return solve


def _runs(keyed: DataFrame, min_words: int, min_repeats: int) -> DataFrame:
    """All runs of each text (a, b), ordered by start and period."""
    pieces = keyed.select("a", "b", F.col("text").cast("binary")).mapInArrow(
        _pieces(min_words, min_repeats), "a long, b long, period long, low long, high long"
    )
    order = Window.partitionBy("a", "b", "period").orderBy("low", "high")
    before = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = pieces.withColumn("new", F.coalesce((F.col("low") > before).cast("int"), F.lit(1)))
    whole = (
        apart.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("a", "b", "period", "run")
        .agg(F.min("low").alias("start"), (F.max("high") - F.min("low") + F.col("period")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(min_words), min_repeats * F.col("period")))
    )
    return whole.groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def find_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The periodic runs of every text.

    Returns the rows and columns of ``docs`` in a struct ``doc``, next to
    ``runs``: an array of (start, period, length) in words numbered from 0,
    ordered by start and period. A run has at least ``min_words`` words and
    ``min_repeats`` periods (3 or more) and its period is the smallest.

    Words end at ASCII white space and are compared exactly. NULL and empty
    texts have no runs. Every row is kept, also repeated rows and rows without
    an id; an empty table gives an empty result.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    text = F.col(f"`{text_col}`")
    keys = [F.xxhash64(F.col(f"`{id_col}`")).alias("a"), F.xxhash64(text).alias("b")]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *keys)
    runs = saved(_runs(docs.select(*keys, text.alias("text")), min_words, min_repeats), "periodic-runs")
    none = F.array().cast("array<struct<start: bigint, period: bigint, length: bigint>>")
    # Texts are dealt out by key at every size, however few have runs.
    return keyed.join(runs.hint("shuffle_merge"), ["a", "b"], "left").select("doc", F.coalesce("runs", none).alias("runs"))


@F.arrow_udf(StringType())
def _collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
    kept = []
    for text, found in zip(texts, runs, strict=True):
        words = (text.as_py() or b"").split()
        if len(found):
            change = np.zeros(len(words) + 1, np.int64)
            for run in found.as_py():
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        kept.append(b" ".join(words).decode())
    return pa.array(kept, pa.string())


def collapsed(text: Column, runs: Column) -> Column:
    """``text`` with only the first period of each run left, words joined by one space; NULL becomes empty."""
    return _collapse(text.cast("binary"), runs)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its runs, the longest of them, and a digest of the text without repetitions."""
    found = find_runs(docs.select("doc_id", "text"))
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest["start"]).alias("start"),
        longest["length"].alias("length"),
        (-longest["period"]).alias("period"),
        F.floor(1000 * longest["length"] / -longest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(collapsed(F.col("doc.text"), F.col("runs")), 256).alias("collapsed_sha256"),
    )
