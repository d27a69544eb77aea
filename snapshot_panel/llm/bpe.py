"""Byte-level BPE encoding and decoding with a local rank file.

The tiktoken library does the merging inside Arrow batches; Spark only hands
out the rows. Long texts are cut first where the split pattern always ends a
match, so a text of any length is encoded piece by piece with the ids that the
whole text would give.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of the pattern runs from a letter or digit into a blank.
SAFE_CUT = re.compile(r"(?<=[A-Za-z0-9])(?=[ \n])")
PIECE_CHARS = 100_000


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only where a match must end.

    A stretch without such a place stays whole.
    """
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@functools.cache
def _encoding(rank_file: str) -> tiktoken.Encoding:
    """The vocabulary, loaded once in each Python worker."""
    with open(SparkFiles.get(rank_file), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _ship(spark: SparkSession, rank_path: str) -> str:
    """Send the rank file to every executor; returns its name there."""
    spark.sparkContext.addFile(rank_path)
    return os.path.basename(rank_path)


def encoder(spark: SparkSession, rank_path: str):
    """A column function from text to ``array<int>`` of token ids.

    NULL and empty texts give an empty list. Strings that look like special
    tokens are ordinary text. Bytes that are not UTF-8 count as U+FFFD.
    """
    name = _ship(spark, rank_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = _encoding(name)
        offsets, parts = [0], []
        for raw in texts:
            text = (raw.as_py() or b"").decode("utf-8", "replace")
            ids = [i for piece in pieces(text) for i in vocabulary.encode_ordinary(piece)]
            parts.append(np.array(ids, dtype=np.int32))
            offsets.append(offsets[-1] + len(ids))
        values = np.concatenate(parts) if parts else np.array([], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

    encode = encode.asNondeterministic()  # keeps the optimizer from running it twice
    return lambda text: encode(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def decoder(spark: SparkSession, rank_path: str):
    """A column function from ``array<int>`` of token ids to the raw bytes they stand for."""
    name = _ship(spark, rank_path)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        vocabulary = _encoding(name)
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        return pa.array(
            [vocabulary.decode_bytes(values[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)],
            pa.binary(),
        )

    return decode.asNondeterministic()


def ids_digest(ids: Column | str) -> Column:
    """SHA-256 of the decimal ids joined by one space."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>") if isinstance(ids, str) else ids, " "), 256)


def token_report(spark: SparkSession, folder: str, rank_path: str | None = None) -> DataFrame:
    """Per document: token count, a digest of the ids, and one of the bytes they decode to.

    ``rank_path`` defaults to the 50k rank file in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    rank_path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encode, decode = encoder(spark, rank_path), decoder(spark, rank_path)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (
        docs.select("doc_id", encode("text").alias("ids"))
        .select("doc_id", "ids", decode("ids").alias("decoded"))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            ids_digest("ids").alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )
