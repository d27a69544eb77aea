"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

A fingerprint bit is 1 if more than half of a text's word shingles have it set
in their hash. To find close fingerprints without comparing all, each is cut
into 32 segments of two bits and embedded as the number of ones in each. The
Manhattan distance of two such points is at most the number of differing bits,
so close fingerprints are close points.

Points are joined on a grid. The segments are dealt to axes, and the counts on
an axis give the coordinate. Points at distance d differ on at most d axes:
they share a cell of the grid for some choice of the other axes. A fingerprint
is indexed in its cell for every choice; more fingerprints get more and
therefore finer axes. Points that share a cell are kept if their Manhattan
distance allows it, and checked on their real bits.

Equal fingerprints count as one throughout. Cells with many fingerprints, say
those of thousands of slightly different copies, aren't paired in place: their
members form a family, which is dealt into blocks, and every two blocks are
compared in a task that returns no more links than it has members.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import components, smallest_ids
from .shared import saved
from .words import mix

BITS = 64
SEGMENTS = 32
SEED = 42
# The chance that two random segments have equally many ones: (1 + 4 + 1) / 16.
SAME_COUNT = 0.375
# What comparing one pair costs, in index rows.
PAIR_COST = 0.05
# Cells with more fingerprints are compared as families, in blocks of BLOCK.
CROWD = 64
BLOCK = 1 << 14
_LOW_BITS = np.uint64(0x5555555555555555)


def fingerprint(text: bytes, words_each: int) -> int:
    """SimHash of a text over its shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    each = min(words_each, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    places = zip(starts[: len(words) - each + 1].tolist(), ends[each - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in places), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 50_000 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def _fingerprints(words_each: int):
    def marks(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or b"", words_each) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "node"])

    return marks


def counts(marks: np.ndarray) -> np.ndarray:
    """The number of ones in every segment, each in unary: 0 as 00, 1 as 01, 2 as 11.

    Manhattan distances are then numbers of differing bits.
    """
    shifted = marks >> np.uint64(1)
    return ((marks | shifted) & _LOW_BITS) | ((marks & shifted & _LOW_BITS) << np.uint64(1))


def axes(number: int) -> np.ndarray:
    """Bit masks that deal the segments to so many axes."""
    return np.array([sum(3 << 2 * s for s in part.tolist()) for part in np.array_split(np.arange(SEGMENTS), number)], np.uint64)


def best_axes(n_marks: int, distance: int) -> int:
    """The number of axes with the least expected cost for so many fingerprints."""

    def cost(number: int) -> float:
        choices = math.comb(number, distance)
        cells = SAME_COUNT ** -(SEGMENTS * (number - distance) / number)
        return choices * n_marks * (1 + PAIR_COST * n_marks / cells / 2)

    return min(range(distance + 1, max(distance + 2, 17)), key=cost)


def cell(points: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Name of the cell that holds a point when only the segments of a mask count."""
    return mix((points & masks) + mix(masks))


def _cells(number: int, distance: int):
    def index(batches):
        choices = [np.bitwise_or.reduce(c) for c in itertools.combinations(axes(number), number - distance)]
        for batch in batches:
            marks = batch.column(0).to_numpy()
            found = cell(counts(marks.view(np.uint64))[:, None], np.array(choices, np.uint64)[None, :])
            for part in range(0, len(marks), 1000):
                names = found[part : part + 1000].reshape(-1).view(np.int64)
                own = np.repeat(marks[part : part + 1000], len(choices))
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(own)], ["cell", "node"])

    return index


def meetings(
    names: np.ndarray, marks: np.ndarray, number: int, distance: int, crowd: int
) -> tuple[np.ndarray, np.ndarray]:
    """(links, crowds) of whole cells, in order: pairs of close fingerprints, and of members with their cell's first.

    A pair that shares several cells is only returned from one.
    """
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    sizes = np.diff(np.append(starts, len(names)))
    left = np.repeat(starts + sizes, sizes) - np.arange(len(names)) - 1
    crowded = np.repeat(sizes > crowd, sizes)
    crowds = np.column_stack([np.repeat(marks[starts], sizes)[crowded], marks[crowded]])
    points, links = counts(marks), [np.empty((0, 2), np.uint64)]
    masks = axes(number)
    one = np.flatnonzero((left > 0) & ~crowded)
    for lag in range(1, crowd):
        one = one[left[one] >= lag]
        if not len(one):
            break
        a = one[np.bitwise_count(points[one] ^ points[one + lag]) <= distance]
        a = a[np.bitwise_count(marks[a] ^ marks[a + lag]) <= distance]
        same = (points[a, None] ^ points[a + lag, None]) & masks == 0
        first = same & (np.cumsum(same, axis=1) <= number - distance)
        chosen = np.bitwise_or.reduce(np.where(first, masks, np.uint64(0)), axis=1)
        a = a[cell(points[a], chosen) == names[a]]
        links.append(np.column_stack([marks[a], marks[a + lag]]))
    return np.concatenate(links), crowds


def _compare_cells(number: int, distance: int, crowd: int):
    def compare(batches):
        names, marks = np.empty(0, np.uint64), np.empty(0, np.uint64)
        for batch in itertools.chain(batches, [None]):
            whole = len(names)
            if batch is not None:
                names = np.concatenate([names, batch.column(0).to_numpy().view(np.uint64)])
                marks = np.concatenate([marks, batch.column(1).to_numpy().view(np.uint64)])
                # The last cell may go on in the next batch.
                whole = int(np.argmax(names == names[-1])) if len(names) else 0
            if whole:
                found = meetings(names[:whole], marks[:whole], number, distance, crowd)
                for sure, pairs in zip((True, False), found, strict=True):
                    a, b = (pa.array(np.ascontiguousarray(p).view(np.int64)) for p in pairs.T)
                    yield pa.RecordBatch.from_arrays([a, b, pa.array(np.full(len(pairs), sure))], ["a", "b", "sure"])
                names, marks = names[whole:], marks[whole:]

    return compare


def block_links(ones: np.ndarray, others: np.ndarray, distance: int) -> np.ndarray:
    """Close pairs between two blocks, only as many as their components need."""
    marks = np.concatenate([ones, others])
    group, links = np.arange(len(marks)), []
    for k, mark in enumerate(ones):
        near = np.flatnonzero(np.bitwise_count(others ^ mark) <= distance) + len(ones)
        new, places = np.unique(group[near], return_index=True)
        for other, place in zip(new.tolist(), near[places].tolist(), strict=True):
            if other != group[k]:
                links.append((k, place))
                group[group == other] = group[k]
    return marks[np.array(links, np.int64).reshape(-1, 2)]


def _compare_blocks(distance: int):
    def compare(table: pa.Table) -> pa.Table:
        marks = table.column("node").to_numpy().view(np.uint64)
        own, one, two = (table.column(c).to_numpy() for c in ("own", "one", "two"))
        links = block_links(marks[own == one], marks[own == two], distance).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return compare


def _links_in_families(crowds: DataFrame, distance: int) -> DataFrame:
    """Close pairs among fingerprints that crowded cells connect."""
    families = saved(components(crowds), "fingerprint-families")
    blocks = saved(families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "family-blocks")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = families.join(blocks, "component").select(
        "component", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    return (
        dealt.select("component", "node", "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
        .groupBy("component", "one", "two")
        .applyInArrow(_compare_blocks(distance), "a long, b long")
    )


def close_pairs(marks: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart.

    ``marks`` has one column of distinct 64-bit fingerprints. Chains of links
    lead from each fingerprint to every close one; pairs in crowds aren't all listed.
    """
    number = best_axes(marks.count(), distance)
    cells = marks.mapInArrow(_cells(number, distance), "cell long, node long")
    met = saved(
        cells.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(
            _compare_cells(number, distance, CROWD), "a long, b long, sure boolean"
        ),
        "fingerprint-meetings",
    )
    links, crowds = met.where("sure").select("a", "b"), met.where("not sure").select("a", "b")
    return links if crowds.isEmpty() else links.union(_links_in_families(crowds, distance))


def near_duplicates(
    docs: DataFrame, words_each: int = 5, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits.

    Returns (id, fingerprint, component_id): the 64 bits as a number, and the
    smallest id that chains of close documents lead to, its own if there is
    none. Words are split at ASCII white space and compared with A-Z
    lower-cased. A text of fewer than ``words_each`` words has one shingle.

    NULL and blank texts have fingerprint 0 and are linked like any other.
    Every row is returned, also repeated ones. Rows without an id have the
    component of close documents with one, or none.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    nodes = saved(rows.mapInArrow(_fingerprints(words_each), f"id {kind}, node long"), "fingerprints")
    marks = saved(nodes.select("node").distinct(), "distinct-fingerprints")
    labels = saved(components(close_pairs(marks, distance)), "close-fingerprints")
    return smallest_ids(nodes, labels).select("id", F.col("node").alias("fingerprint"), "component_id")


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the fingerprint of its 4-word shingles in hexadecimal, and its component at 4 bits."""
    found = near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"), words_each=4, distance=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")
