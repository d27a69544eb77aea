import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapshot_panel.llm import bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.RANK_FILE)
TEXTS = ["", None, "Hello  world's 123\n\n tokens", "naïve 漢字 🙂 <|endoftext|>", "word " * 60_000, "a" * 250_000, " \n" * 999]


@pytest.fixture(scope="module")
def coded(spark):
    encode, decode = bpe.encoder(spark, RANKS), bpe.decoder(spark, RANKS)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "k int, text string").select("k", encode("text").alias("ids"))
    return {r.k: r for r in rows.select("k", "ids", decode("ids").alias("decoded")).collect()}


def test_decoding_restores_the_bytes(coded):
    assert [bytes(coded[k].decoded) for k in range(len(TEXTS))] == [(t or "").encode() for t in TEXTS]


def test_ids_are_those_of_the_library(coded, spark):
    spark.sparkContext.addFile(RANKS)
    whole = bpe._encoding(bpe.RANK_FILE)
    assert [list(coded[k].ids) for k in range(len(TEXTS))] == [whole.encode_ordinary(t or "") for t in TEXTS]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab1 \n\t.'é ", max_size=60), st.integers(1, 20))
def test_cuts_change_nothing(spark, text, size):
    spark.sparkContext.addFile(RANKS)
    vocabulary = bpe._encoding(bpe.RANK_FILE)
    parts = list(bpe.pieces(text, size))
    assert "".join(parts) == text
    assert [i for part in parts for i in vocabulary.encode_ordinary(part)] == vocabulary.encode_ordinary(text)
