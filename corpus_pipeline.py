"""Cleaning a text corpus for training: five stages, each reading what the last one wrote.

Every stage takes (spark, documents, folder of the stored tables). All but the
last return documents with the columns they came with; the last returns tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_panel.llm import bpe, decontaminate, jaccard_join, line_dedup, toxicity
from snapshot_panel.llm.shared import saved
from snapshot_panel.sources.tables import read_table

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    model = toxicity.fit_toxicity(toxicity.training_examples(docs, read_table(spark, folder, "labels")))
    scored = docs.select(
        F.struct("*").alias("doc"), toxicity.toxicity_score(model, F.col("text")).alias("score")
    )
    return scored.where(F.col("score") < TOXIC_FROM).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return line_dedup.drop_shared_lines(docs).select("doc.*").withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates.

    A row that repeats both id and text goes too; rows without an id all stay.
    """
    chosen = jaccard_join.similar_sets(docs).where("id = component_id").select(F.col("id").alias("doc_id")).distinct()
    kept = docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark passages."""
    found = decontaminate.find_test_passages(docs, read_table(spark, folder, "benchmark"))
    return found.where(~decontaminate.contaminated()).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, by the rank file in the folder that TOKENIZER_DIR names."""
    encode = bpe.encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    return docs.select("doc_id", encode("text").alias("ids")).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents, each written to the shared folder and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
