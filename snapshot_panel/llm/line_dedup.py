"""Dropping lines that many documents share.

Menus, licence texts and cookie notices repeat across a crawl as whole lines.
Each document's lines are reduced to a key (outer ASCII white space stripped,
A-Z lower-cased), keys are hashed and counted by document, and every line
whose key stands in too many documents goes. The rest stays in its place.

Only hashes and ids are shuffled for the counting; texts move once, to meet
the list of hashes that their document loses. Hashes have 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shared import ascii_lower, saved

BLANKS = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS))


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove the lines whose key is found in at least ``min_docs`` documents.

    Returns the rows and columns of ``docs`` with the text shortened, in a
    struct ``doc``, next to ``n_lines`` and ``n_dropped``. Keys shorter than
    ``min_chars`` are never dropped.

    A NULL text counts as one empty line and stays NULL. A document that loses
    every line keeps an empty text. Rows with the same id are one document for
    the counting, as are all rows without an id; each row is kept. A line
    repeated inside one document counts once. An empty table gives an empty
    result.
    """
    doc, text = F.col("doc"), F.col(f"doc.`{text_col}`")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(f"`{id_col}`").alias("id"))
    keys = F.transform(_lines(ascii_lower(text)), _key)
    hashes = F.transform(F.filter(keys, lambda k: F.length(k) >= min_chars), lambda k: F.xxhash64(k))
    found = rows.select("id", F.explode(F.array_distinct(hashes)).alias("line"))
    shared = saved(
        found.distinct().groupBy("line").count().where(F.col("count") >= min_docs).select("line"), "shared-lines"
    )
    losses = found.join(shared, "line").groupBy("id").agg(F.collect_set("line").alias("lost"))

    met = rows.join(losses.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id")), "left")
    kept = F.filter(
        _lines(text),
        lambda line: ~(
            (F.length(_key(line)) >= min_chars)
            & F.array_contains(F.col("lost"), F.xxhash64(ascii_lower(_key(line))))
        ),
    )
    cut = met.select(
        doc, F.size(_lines(text)).cast("long").alias("n_lines"), F.when(F.col("lost").isNotNull(), kept).alias("kept")
    )
    return cut.select(
        F.when(F.col("kept").isNull(), doc)
        .otherwise(doc.withField(f"`{text_col}`", F.when(text.isNotNull(), F.array_join("kept", "\n"))))
        .alias("doc"),
        "n_lines",
        F.coalesce(F.col("n_lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of the kept text."""
    cut = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("doc.text", F.lit("")), 256).alias("kept_sha256")
    )
