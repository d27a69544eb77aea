"""Exact set-similarity join of documents by their word shingles.

Two sets with Jaccard similarity of at least T differ in few shingles, at most
H for sets of their sizes. The universe of shingles is cut into segments by
hash. Differences reach at most H segments, so a set that fills more than H
has one whose part is equal in both.

- *Size bands.* H and the segments depend on the sizes. Sets are grouped in
  bands; each is indexed in its own band and in lower ones that may hold
  partners.
- *Segment subsets.* A set is indexed by hashes of its first H + 1 filled parts
  in the order of the segments. Of two similar sets, neither can have more than
  H parts before the first one they share, so these parts meet.
- *One-deletion neighbourhoods.* The few sets that fill H segments or fewer are
  also indexed in segments with allowances: 1 asks for equal parts, be they
  empty, 2 lets them differ by one shingle, found by leaving out each in turn.
  With allowances that add up to H + 1, some segment must agree.
- *Cost-based allocation.* For every band, the share of segments with allowance
  2 is chosen from the number of sets in it: more index rows against fewer
  chance meetings.

Documents with equal sets are one node from the start. Sets that meet in a
segment are paired by number, and pairs whose shingles fall too differently into
256 buckets are dropped: the counts can't differ by more than the sets. Groups too
large to be paired, say thousands of slightly different copies, are compared by
these counts in blocks. What is left forms families. Their texts are dealt into blocks, each compared inside one
task, which returns no more links than it has sets. Blocks of a family are
compared with each other only as far as parts of it aren't linked yet. Shingles are
compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import components, smallest_ids
from .shared import saved
from .words import UNSPACED, chunks, hashed_words, mix

BAND_GROWTH = 2
# What verifying one pair costs, in index rows.
PAIR_COST = 50
BUCKETS = 256
# Larger groups aren't paired before their sets are compared, in blocks of BLOCK sets.
SMALL_GROUP = 32
BLOCK = 128


def band_of(size: int) -> tuple[int, int]:
    """Least and greatest set size of the band that holds ``size``."""
    low = 1
    while True:
        high = max(low, int(low * BAND_GROWTH))
        if size <= high:
            return low, high
        low = high + 1


def most_differences(sizes: int, percent: int) -> int:
    """Most shingles in which two similar sets differ, given the sum of their sizes."""
    return (100 - percent) * sizes // (100 + percent)


def most_partner_differences(size: int, percent: int) -> int:
    """Most shingles in which a set of this size differs from any similar one."""
    return most_differences(size + 100 * size // percent, percent)


def allocate(band: tuple[int, int], n_sets: int, percent: int) -> tuple[int, int]:
    """(segments with allowance 2, segments with allowance 1) of least expected cost.

    Chance meetings are those of parts that are empty or nearly so; parts of
    ``t`` shingles on average are empty with chance ``exp(-t)``.
    """
    low, high = band
    needed = most_partner_differences(high, percent) + 1
    best = None
    for double in range(0, (needed + 1) // 2 + 1, max(1, needed // 16)):
        single = max(0, needed - 2 * double)
        part = (low + high) / 2 / (double + single)
        rows = n_sets * (single + double * (part + 1))
        empty = math.exp(-2 * part)
        pairs = n_sets**2 / 2 * (single * empty + double * empty * (1 + 2 * part))
        cost = rows + PAIR_COST * pairs
        if best is None or cost < best[0]:
            best = (cost, double, single)
    return best[1], best[2]


def filled_segments(band: tuple[int, int], percent: int) -> int:
    """Segments of a band in which nearly every set fills more than it may differ in from a similar one."""
    most = most_partner_differences(band[1], percent)
    return most + most // 3 + 2


def shingle_sets(texts: pa.Array, words_each: int):
    """Sorted distinct shingle hashes of each text; a text of fewer words has one shingle of all."""
    for data, offsets in chunks(texts):
        words, bounds = hashed_words(data, offsets, UNSPACED)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if a == b:
                yield words[a:a]
                continue
            each = min(words_each, b - a)
            shingles = np.full(b - a - each + 1, each, dtype=np.uint64)
            for k in range(each):
                shingles = mix(shingles + words[a + k : b - each + 1 + k])
            yield np.unique(shingles)


def set_node(shingles: np.ndarray) -> int:
    """One number for a whole set, the same for equal sets."""
    return int(mix(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True)).view(np.int64)[0])


def bucket_counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each bucket, 255 at most."""
    return np.minimum(np.bincount((shingles & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS), 255).astype(np.uint8).tobytes()


def _nodes(words_each: int):
    def sets(batches):
        for batch in batches:
            found = [
                (len(s), set_node(s), bucket_counts(s)) if len(s) else (0, None, None)
                for s in shingle_sets(batch.column(1), words_each)
            ]
            sizes, nodes, counts = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(counts, pa.binary())],
                ["id", "n_shingles", "node", "counts"],
            )

    return sets


def filled_keys(shingles: np.ndarray, band: int, segments: int) -> np.ndarray:
    """Index keys of a set's filled parts in one band, in the order of the segments."""
    part = (shingles >> np.uint64(32)) % np.uint64(segments)
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    salts = mix(part[starts] + np.uint64((band << 32) + (1 << 31)))
    return mix(np.add.reduceat(mix(shingles[order]), starts) + salts)


def neighbour_keys(shingles: np.ndarray, band: int, double: int, single: int) -> np.ndarray:
    """Index keys of all parts of a set in one band, empty ones too; more for parts that may differ."""
    n_parts = double + single
    part = ((shingles >> np.uint64(32)) % np.uint64(n_parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, marks = part[order], mix(shingles[order])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(marks, dtype=np.uint64)])
    ends = np.searchsorted(part, np.arange(n_parts + 1))
    totals = sums[ends[1:]] - sums[ends[:-1]]
    salts = mix(np.arange(n_parts, dtype=np.uint64) + np.uint64(band << 32))
    left_out = ends[double]
    shorter = totals[part[:left_out]] - marks[:left_out] + salts[part[:left_out]]
    return mix(np.concatenate([totals + salts, shorter]))


def index_keys(shingles: np.ndarray, plan: dict[tuple[int, int], tuple[int, int]], percent: int) -> Iterator[np.ndarray]:
    """All index keys of a set, band by band."""
    size = len(shingles)
    most = most_partner_differences(size, percent)
    for (low, high), allowances in plan.items():
        if low <= size and percent * size <= 100 * high:
            keys = filled_keys(shingles, low, filled_segments((low, high), percent))
            yield keys[: most + 1]
            if len(keys) <= most:
                yield neighbour_keys(shingles, low, *allowances)


def _index(plan: dict[tuple[int, int], tuple[int, int]], words_each: int, percent: int):
    def keys(batches):
        seen = set()
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), words_each):
                # Copies in one partition are indexed once.
                if not len(shingles) or (node := set_node(shingles)) in seen:
                    continue
                seen.add(node)
                if rows := list(index_keys(shingles, plan, percent)):
                    found = np.concatenate(rows).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), node))], ["key", "node"])

    return keys


def _own_texts(words_each: int):
    """The (node, text) rows whose text has the node's set; another text under the same id hasn't."""

    def own(batches):
        for batch in batches:
            nodes = [set_node(s) if len(s) else None for s in shingle_sets(batch.column(1), words_each)]
            yield batch.filter(pc.equal(batch.column(0), pa.array(nodes, pa.int64())))

    return own


def _may_be_similar(percent: int):
    def check(batches):
        for batch in batches:
            sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            one, other = (
                np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, BUCKETS).astype(np.int16) for k in (4, 5)
            )
            apart = np.abs(one - other).sum(axis=1)
            near = pa.array(apart <= (100 - percent) * sizes // (100 + percent))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(near), batch.column(1).filter(near)], ["a", "b"])

    return check


def _promising_pairs(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each small group, without those that bucket counts rule out."""
    pairs = groups.join(groups.toDF("key", "other").hint("shuffle_merge"), "key").where("node < other")
    left = sets.select(F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("counts").alias("counts_a"))
    right = sets.select(F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("counts").alias("counts_b"))
    return (
        saved(pairs.select(F.col("node").alias("a"), F.col("other").alias("b")).distinct(), "candidate-pairs")
        .join(left.hint("shuffle_merge"), "a")
        .join(right.hint("shuffle_merge"), "b")
        .select("a", "b", "size_a", "size_b", "counts_a", "counts_b")
        .mapInArrow(_may_be_similar(percent), "a long, b long")
    )


def _link_by_counts(percent: int):
    """Links that join all sets of a block which may be similar by their bucket counts."""

    def link(table: pa.Table) -> pa.Table:
        nodes, sizes = table.column("node").to_numpy(), table.column("size").to_numpy()
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint8).reshape(-1, BUCKETS).astype(np.int16)
        group, links = np.arange(len(nodes)), []
        for k in range(len(nodes)):
            apart = np.abs(counts - counts[k]).sum(axis=1)
            for other in np.flatnonzero(apart <= (100 - percent) * (sizes + sizes[k]) // (100 + percent)):
                if group[other] != group[k]:
                    links.append((nodes[k], nodes[other]))
                    group[group == group[other]] = group[k]
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return link


def _links_in_crowds(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """What is left of large groups once bucket counts have been compared, block by block.

    Many sets meet in a passage that they share and have little else in common.
    Counts are a small part of a text's size, so that such groups fall apart
    before any text is moved.
    """
    groups = saved(components(crowds), "crowds")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        groups.join(saved(blocks, "crowd-blocks"), "component")
        .select("component", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("component", "node", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    )
    return (
        dealt.join(sets.select("node", "size", "counts").hint("shuffle_merge"), "node")
        .groupBy("component", "one", "two")
        .applyInArrow(_link_by_counts(percent), "a long, b long")
    )


def block_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Similar pairs among sorted sets, only as many as their components need."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    group, links = np.arange(len(sets)), []
    for k, own in enumerate(sets):
        low, high = np.searchsorted(values, own), np.searchsorted(values, own, "right")
        runs = high - low
        places = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(low, runs)
        common = np.bincount(owner[places], minlength=len(sets))
        for other in np.flatnonzero(100 * common >= percent * (sizes + len(own) - common)):
            if group[other] != group[k]:
                links.append((k, int(other)))
                group[group == group[other]] = group[k]
    return links


def _compare_blocks(words_each: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        sets = [s for texts in table.column("text").chunks for s in shingle_sets(texts, words_each)]
        links = np.array(block_links(sets, percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    return compare


def _links_in_families(families: DataFrame, texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Similar pairs among the sets of each family, as many as their components need.

    First every set is compared within its own block, which also holds the
    family's first set. Near copies of one text are mostly linked then. What a
    large family still lacks are links between its largest part and the others,
    and among the others: only blocks of these are brought together.
    """

    def compared(dealt: DataFrame, block: list[str]) -> DataFrame:
        # Texts are a fraction of the size of their shingle hashes.
        return dealt.join(texts.hint("shuffle_merge"), "node").groupBy("component", *block).applyInArrow(_compare_blocks(words_each, percent), "a long, b long")

    def blocks(members: str) -> Column:
        return F.ceil(F.col(members) / BLOCK).cast("int")

    def dealt_to(n_blocks: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(n_blocks)).cast("int")

    sizes = families.groupBy("component").agg(F.count("*").alias("members")).select("component", blocks("members").alias("blocks"))
    placed = families.join(saved(sizes, "family-blocks"), "component")
    everywhere = F.when(F.col("node") == F.col("component"), F.sequence(F.lit(0), F.col("blocks") - 1))
    own = placed.select("component", "node", F.explode(everywhere.otherwise(F.array(dealt_to("blocks")))).alias("block"))
    links = saved(compared(own, ["block"]), "links-in-blocks")

    linked = components(links).toDF("node", "part")
    parted = saved(
        placed.where("blocks > 1").join(linked, "node", "left").select("component", "node", F.coalesce("part", "node").alias("part")),
        "family-parts",
    )
    largest = (
        parted.groupBy("component", "part")
        .agg(F.count("*").alias("members"))
        .groupBy("component")
        .agg(F.max(F.struct("members", "part")).alias("largest"), F.sum("members").alias("members"))
        .select("component", "largest.*", (F.col("members") - F.col("largest.members")).alias("others"))
        .where("others > 0")
        .select("component", F.col("part").alias("main"), blocks("members").alias("main_blocks"), blocks("others").alias("other_blocks"))
    )
    in_main = F.col("part") == F.col("main")
    last = F.col("main_blocks") + F.col("other_blocks") - 1
    apart = (
        parted.join(saved(largest, "largest-parts"), "component")
        .select(
            "component",
            "node",
            F.when(in_main, dealt_to("main_blocks")).otherwise(F.col("main_blocks") + dealt_to("other_blocks")).alias("own"),
            F.explode(F.sequence(F.when(in_main, F.col("main_blocks")).otherwise(0), last)).alias("other"),
        )
        .select("component", "node", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    )
    return links.union(compared(apart, ["one", "two"]))


def similar_sets(
    docs: DataFrame, words_each: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets reach a Jaccard similarity of ``percent``/100.

    Returns (id, n_shingles, component_id): the size of the set and the
    smallest id that chains of similar documents lead to, its own if there is
    none. Words are split at ASCII white space and compared with A-Z
    lower-cased. A text of fewer than ``words_each`` words has one shingle.

    NULL and blank texts have no shingles and are similar to nothing. Rows
    that repeat an id are each returned; their links count for that id alone
    as far as their own texts carry them. Rows without an id are left without
    a component unless a document with an id is similar.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    nodes = saved(rows.mapInArrow(_nodes(words_each), f"id {id_type}, n_shingles long, node long, counts binary"), "shingle-sets")

    # Bands with enough sets for a pair; a single set can only meet its neighbours' band.
    sizes = nodes.where("n_shingles > 0").groupBy("n_shingles").agg(F.approx_count_distinct("node").alias("sets"))
    population: dict[tuple[int, int], int] = {}
    for size, count in sizes.toLocalIterator():
        band = band_of(size)
        population[band] = population.get(band, 0) + count
    plan = {band: allocate(band, count, percent) for band, count in population.items()}

    # One shuffle brings the keys together; only those of different sets are kept.
    index = rows.select("text").mapInArrow(_index(plan, words_each, percent), "key long, node long")
    group = Window.partitionBy("key")
    ends = index.select("*", F.min("node").over(group).alias("least"), F.max("node").over(group).alias("greatest"))
    meetings = saved(ends.where("least < greatest").select("key", "node").distinct(), "segment-groups")
    sizes = saved(meetings.groupBy("key").agg(F.count("*").alias("count"), F.min("node").alias("first")), "group-sizes")
    sized = saved(meetings.join(sizes.hint("shuffle_merge"), "key"), "sized-groups")

    # One document stands for each set that met another.
    known = nodes.groupBy("node").agg(
        F.min("id").alias("id"), F.any_value("n_shingles").alias("size"), F.any_value("counts").alias("counts")
    )
    sets = saved(known.join(sized.select("node").distinct().hint("shuffle_merge"), "node"), "met-sets")
    pairs = _promising_pairs(sized.where(F.col("count") <= SMALL_GROUP).select("key", "node"), sets, percent)
    crowds = _links_in_crowds(sized.where(F.col("count") > SMALL_GROUP).select("first", "node"), sets, percent)
    families = saved(components(pairs.union(crowds)), "set-families")

    # Only now are texts moved, those of the families' sets.
    chosen = families.join(sets.select("node", "id"), "node").select("node", "id")
    texts = rows.join(chosen.hint("shuffle_merge"), "id").select("node", "text")
    own = saved(texts.mapInArrow(_own_texts(words_each), "node long, text binary"), "family-texts")
    links = _links_in_families(families, own, words_each, percent)
    labels = saved(components(links), "similar-sets")

    return smallest_ids(nodes, labels).select("id", "n_shingles", "component_id")


def similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of 3-word shingles and its component at a similarity of 0.9."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return similar_sets(docs, words_each=3, percent=90).withColumnRenamed("id", "doc_id")
