"""Hard negatives for contrastive training, found exactly.

A hard negative scores high with an anchor, though its label differs, but not
so high that it may be a mislabelled positive. Scores are inner products of
whole numbers, so results don't depend on the order of additions.

Anchors are compared with all vectors in blocks, without scoring every pair.
For each segment of a vector its mean and deviation are stored. The product of
two segments lies within the product of their means (times the length) plus or
minus the product of their deviations, so summaries bound a score from both
sides. Pairs that coarse segments can't rule out are bounded again with fine
ones, and only the rest is scored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import saved

# Segments of the two levels of summaries.
COARSE, FINE = 4, 16
BLOCK, ANCHOR_BLOCK = 1 << 14, 1 << 11
_VECTOR = "id {id}, label {label}, vector array<long>, coarse array<double>, fine array<double>"


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means, then deviations, of each vector's segments.

    Both are scaled so that the products of two rows' means and of their
    deviations, added and subtracted, are the bounds of the rows' score.
    """
    width = vectors.shape[1]
    starts = np.unique(np.arange(segments) * width // segments)
    lengths = np.diff(np.append(starts, width))
    means = np.add.reduceat(vectors, starts, axis=1) / lengths
    spread = np.add.reduceat((vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1)
    return np.hstack([means * np.sqrt(lengths), np.sqrt(spread)])


def bounds(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of one vector with others, by their summaries."""
    half = len(one) // 2
    means, spread = others[:, :half] @ one[:half], others[:, half:] @ one[half:]
    slack = 1 + 1e-9 * (np.abs(means) + spread)
    return means - spread - slack, means + spread + slack


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().values.to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Block:
    """Vectors of one block with their summaries, ordered by id."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("id")
        self.ids, self.labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        self.coarse, self.fine = _matrix(table.column("coarse")), _matrix(table.column("fine"))
        self.vectors = _matrix(table.column("vector"))
        self.most = int(np.abs(self.vectors).max(initial=0))
        self.floats = self.vectors.astype(np.float64)

    def scores(self, vector: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact scores; doubles hold them as long as they stay below 2**53."""
        if self.most * int(np.abs(vector).max(initial=0)) * len(vector) < 1 << 53:
            return (self.floats[rows] @ vector.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ vector

    def within(self, anchor: Block, k: int, rows: np.ndarray, low: float, high: float) -> np.ndarray:
        """Those of ``rows`` whose score with the k-th anchor may lie from ``low`` to ``high``."""
        for level in ("coarse", "fine"):
            least, greatest = bounds(getattr(anchor, level)[k], getattr(self, level)[rows])
            rows = rows[(greatest >= low) & (least <= high)]
        return rows

    def best_alike(self, anchor: Block, k: int, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``number`` best other rows with the anchor's label, and their scores."""
        rows = np.flatnonzero((self.labels == anchor.labels[k]) & (self.ids != anchor.ids[k]))
        if len(rows) > 4 * number:
            promising = np.argpartition(-bounds(anchor.coarse[k], self.coarse[rows])[1], 2 * number)[: 2 * number]
            enough = np.sort(self.scores(anchor.vectors[k], rows[promising]))[-number]
            rows = self.within(anchor, k, rows, enough, np.inf)
        return first(rows, self.scores(anchor.vectors[k], rows), number)


def first(rows: np.ndarray, scores: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows with the highest scores; of equal ones the earlier."""
    order = np.lexsort((rows, -scores))[:number]
    return rows[order], scores[order]


def _positives(number: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        block, chosen = Block(rows), Block(anchors)
        found = [(k, *block.best_alike(chosen, k, number)) for k in range(len(chosen.ids))] if len(block.ids) else []
        return _table(
            {
                "anchor_id": [np.repeat(chosen.ids[k], len(r)) for k, r, _ in found],
                "positive_id": [block.ids[r] for _, r, _ in found],
                "positive_score": [s for *_, s in found],
            },
            {"anchor_id": chosen.ids, "positive_id": block.ids},
        )

    return search


def _negatives(number: int, low: int, high: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        anchors = anchors.sort_by("id")
        block, chosen = Block(rows), Block(anchors)
        found = []
        for k, positives in enumerate(anchors.column("positives").to_pylist() if len(block.ids) else []):
            limits = [(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in positives]
            near = np.flatnonzero(block.labels != chosen.labels[k])
            near = block.within(chosen, k, near, min(a for a, _ in limits), max(b for _, b in limits))
            scores = block.scores(chosen.vectors[k], near)
            for p, (least, most) in zip(positives, limits, strict=True):
                fit = (scores >= least) & (scores <= most)
                found.append((k, p, *first(near[fit], scores[fit], number)))
        return _table(
            {
                "anchor_id": [np.repeat(chosen.ids[k], len(r)) for k, _, r, _ in found],
                "positive_id": [np.repeat(np.array(p["positive_id"], chosen.ids.dtype), len(r)) for _, p, r, _ in found],
                "positive_score": [np.repeat(np.int64(p["positive_score"]), len(r)) for _, p, r, _ in found],
                "negative_id": [block.ids[r] for *_, r, _ in found],
                "negative_score": [s for *_, s in found],
            },
            {"anchor_id": chosen.ids, "positive_id": chosen.ids, "negative_id": block.ids},
        )

    return search


def _table(parts: dict[str, list[np.ndarray]], kinds: dict[str, np.ndarray]) -> pa.Table:
    empty = {name: kinds[name][:0] if name in kinds else np.empty(0, np.int64) for name in parts}
    return pa.table({name: np.concatenate([empty[name], *arrays]) for name, arrays in parts.items()})


def _summarized(batches):
    for batch in batches:
        table = pa.Table.from_batches([batch])
        vectors = _matrix(table.column("vector")).astype(np.float64)
        for name, segments in (("coarse", COARSE), ("fine", FINE)):
            table = table.append_column(name, pa.array(list(summaries(vectors, segments)), pa.list_(pa.float64())))
        yield from table.to_batches()


def _in_blocks(rows: DataFrame, anchors: DataFrame, counts: tuple[int, int], search: Callable, schema: str) -> DataFrame:
    """Run ``search`` on every block of rows with every block of anchors."""
    n_rows, n_anchors = (max(1, -(-count // size)) for count, size in zip(counts, (BLOCK, ANCHOR_BLOCK), strict=True))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt_rows = rows.select("*", own(n_rows).alias("one"), every(n_anchors).alias("two"))
    dealt_anchors = anchors.select("*", every(n_rows).alias("one"), own(n_anchors).alias("two"))
    return dealt_rows.groupBy("one", "two").cogroup(dealt_anchors.groupBy("one", "two")).applyInArrow(search, schema)


def _best(found: DataFrame, keys: list[str], side: str, number: int) -> DataFrame:
    """The ``number`` rows with the highest score for each key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{side}_score"), f"{side}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number)


def hard_negatives(
    vectors: DataFrame,
    anchors: str,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``vectors`` has the columns (id, label, vector); ``anchors`` is a condition
    on id that chooses the anchors. Components are multiplied by ``scale`` and
    rounded down. An anchor's positives are the rows of its label that score
    highest with it. For each of them, the negatives are the highest scores
    among other labels that lie between the two percentages of the positive's
    score. Ties go to the smaller id.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). Rows without an id or label, and vectors that are NULL or
    hold a NULL or a number that isn't finite, take no part. Rows that repeat
    an id count once, with the smallest label and vector. Shorter vectors are
    filled up with zeros. An anchor without positives, or a positive without
    negatives, has no rows.
    """
    whole = lambda x: F.floor(scale * x.cast("double")).cast("long")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.select("id", "label", "vector")
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
        .select("id", "label", F.transform("vector", whole).alias("vector"))
    )
    width, n_rows = usable.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*")).first()
    width = max(width, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    once = usable.groupBy("id").agg(F.min(F.struct("label", filled.alias("vector"))).alias("row")).select("id", "row.*")
    kinds = {name: once.schema[name].dataType.simpleString() for name in ("id", "label")}
    rows = saved(once.mapInArrow(_summarized, _VECTOR.format(**kinds)), "summarized-vectors")
    chosen = rows.where(anchors)
    counts = (n_rows, chosen.count())

    key = kinds["id"]
    alike = _in_blocks(rows, chosen, counts, _positives(positives), f"anchor_id {key}, positive_id {key}, positive_score long")
    best = _best(alike, ["anchor_id"], "positive", positives)
    listed = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    ready = saved(chosen.join(listed, "id"), "anchors-with-positives")
    schema = f"anchor_id {key}, positive_id {key}, positive_score long, negative_id {key}, negative_score long"
    others = _in_blocks(rows, ready, counts, _negatives(negatives, *percent), schema)
    return _best(others, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
