"""Document fingerprints by winnowing.

Every run of ``gram`` words is hashed, and from every ``window`` neighbouring
hashes the smallest is kept, the rightmost one on ties, with its position. Two
texts that share ``window + gram - 1`` words in a row therefore share at least
one fingerprint, and the positions say where.

Words are what white space separates. All steps are SQL array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 6

# A hash's upper 33 bits rank it; below them 30 bits count positions downwards,
# so that the smallest number is the smallest hash and then the rightmost place.
POSITION_BITS = 30
LAST_POSITION = (1 << POSITION_BITS) - 1


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row, also where ``use`` reads it in a loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _starts(items: Column, length: int) -> Column:
    """First places (from 1) of all runs of ``length`` items; one run if there are fewer."""
    return F.sequence(F.lit(1), F.greatest(F.size(items) - length + 1, F.lit(1)))


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """``array<struct<position: int, hash: bigint>>``: the kept hashes in order.

    Positions count words from 0. A text of fewer than ``gram`` words has one
    hash, over all of them; NULL, empty and blank texts have none. Equal texts
    have equal fingerprints.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")

    def hashes(words: Column) -> Column:
        return F.transform(_starts(words, gram), lambda i: F.xxhash64(F.slice(words, i, gram)))

    def ranked(hashes: Column) -> Column:
        return F.transform(
            hashes,
            lambda h, i: F.shiftleft(F.shiftrightunsigned(h, POSITION_BITS + 1), POSITION_BITS) + (LAST_POSITION - i),
        )

    def smallest(ranks: Column) -> Column:
        return F.array_distinct(
            F.transform(_starts(ranks, window), lambda i: F.array_min(F.slice(ranks, i, window)))
        )

    def kept(hashes: Column) -> Column:
        positions = F.transform(
            _bound(ranked(hashes), smallest), lambda r: (LAST_POSITION - r.bitwiseAND(LAST_POSITION)).cast("int")
        )
        return F.transform(positions, lambda p: F.struct(p.alias("position"), F.get(hashes, p).alias("hash")))

    none = F.array().cast("array<struct<position: int, hash: bigint>>")
    return _bound(words, lambda w: F.when(F.size(w) == 0, none).otherwise(_bound(hashes(w), kept)))


def likeness(one: Column, other: Column) -> Column:
    """Share of the hashes of two fingerprints that both have; 1 for two without any."""
    both = F.size(F.array_union(one["hash"], other["hash"]))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(one["hash"], other["hash"])) / both)


def written(marks: Column) -> Column:
    """A fingerprint as text: ``position:hash`` in hexadecimal, comma-joined."""
    return F.array_join(F.transform(marks, lambda m: F.concat_ws(":", m["position"], F.hex(m["hash"]))), ",")


def edit_report(texts: DataFrame) -> DataFrame:
    """How far fingerprints follow an edit.

    Takes (doc_id, text, edited, next_text) and returns the fingerprints of
    the text and its edited form, and the likeness of the text's to those of
    its edited form and of the next document.
    """
    marked = texts.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("own"),
        fingerprint(F.col("edited")).alias("changed"),
        fingerprint(F.col("next_text")).alias("following"),
    )
    return marked.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written(F.col("own")).alias("fingerprint"),
        written(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
