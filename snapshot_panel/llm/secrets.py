"""Finding credentials in texts.

Three fixed patterns catch secrets that announce themselves: values assigned to
a name like ``password``, access keys with a known prefix, and long hex runs.
Other random-looking strings are found by two character Markov models, one of
random strings and one of ordinary identifiers: a string is reported where the
first explains it better, by the log-likelihood ratio per character.

Everything runs as SQL expressions. Positions are code points, end exclusive.
"""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

NAMES = r"(?i:password|passwd|secret|token|api_?key)"
# Kind, pattern with the value in group 2, least length of the value. Runs of
# one character class can be asked for their length in the pattern itself; an
# assigned value can't, since a short one still uses up its match.
BASE_KINDS = (
    ("assign", rf"""({NAMES}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 12),
    ("access", r"((AKIA[A-Z0-9]{14,}))", 18),
    ("hex", r"(([0-9a-f]{16,}))", 16),
)
CANDIDATE = ("random", r"(([A-Za-z0-9+/_=-]{20,}))", 20)
IDENTIFIER = r"[A-Za-z0-9+/_=-]{8,}"

# The characters of candidates; the models have one cell for each pair of them.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
SPANS = "array<struct<start: int, rank: int, kind: string, end: int, value: string>>"


def _spans(text: Column, rank: int, kind: str, pattern: str, least: int) -> Column:
    """All leftmost non-overlapping matches of one kind with a long enough value.

    Each match is also extracted with the gap before it, so that summed
    lengths give the positions. ``\\G`` ties a gap to the match before; without
    it the text after the last match would be searched from every character.
    """

    def every(expression: str, group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(expression), F.lit(group))

    found = F.arrays_zip(
        F.transform(every(rf"\G(?s:.*?){pattern}", 0), F.length).alias("step"),
        F.transform(every(pattern, 1), F.length).alias("chars"),
        every(pattern, 2).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def advance(state: Column, match: Column) -> Column:
        end = state["at"] + match["step"]
        span = F.struct(
            (end - match["chars"]).alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
            match["value"].alias("value"),
        )
        long_enough = F.length(match["value"]) >= least
        return F.struct(
            end.alias("at"),
            F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    return F.when(text.rlike(pattern), F.aggregate(found, start, advance, lambda state: state["spans"])).otherwise(
        F.array().cast(SPANS)
    )


def base_spans(text: Column) -> Column:
    """Matches of the fixed patterns, by start and then in the order of the kinds."""
    return F.sort_array(F.concat(*[_spans(text, rank, *kind) for rank, kind in enumerate(BASE_KINDS)]))


def labelled_strings(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", sample_docs: int = 20_000) -> DataFrame:
    """Training strings (value, is_random) from at most ``sample_docs`` documents.

    What the fixed patterns catch is random; other long words of the same
    documents are ordinary. The documents are those whose hashed id is lowest;
    rows without an id aren't used.
    """
    rows = docs.where(F.col(f"`{id_col}`").isNotNull()).select(
        F.xxhash64(F.col(f"`{id_col}`")).alias("order"), F.col(f"`{text_col}`").alias("text")
    )
    # Only hashes are sorted; the texts are filtered where they are read.
    last = rows.select("order").orderBy("order").limit(sample_docs).agg(F.max("order")).first()[0]
    sample = rows.where(F.col("order") <= F.lit(last))
    text = F.coalesce("text", F.lit(""))
    rest = reduce(lambda t, kind: F.regexp_replace(t, kind[1], " "), BASE_KINDS, text)
    return sample.select(
        F.explode(
            F.concat(
                F.transform(base_spans(text), lambda s: F.struct(s["value"].alias("value"), F.lit(True).alias("is_random"))),
                F.transform(
                    F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0)),
                    lambda v: F.struct(v.alias("value"), F.lit(False).alias("is_random")),
                ),
            )
        ).alias("sample")
    ).select("sample.*")


def random_strings(spark: SparkSession, count: int = 20_000) -> DataFrame:
    """Training strings (value, is_random) as a key generator makes them: digests in base 64.

    With these the models also know secrets that no fixed pattern announces.
    """
    digest = F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256)))
    return spark.range(count).select(F.rtrim(digest, F.lit("=")).alias("value"), F.lit(True).alias("is_random"))


def fit_pair_ratios(samples: DataFrame, smoothing: float = 0.5, backoff: float = 10.0) -> list[float]:
    """Log-likelihood ratio of every pair of characters, random against ordinary.

    Both models give the chance of a character after the one before it. Rare
    pairs back off to how often the second character follows any other.
    Only the counts reach the driver, at most two for each pair of the alphabet.
    """
    places = F.sequence(F.lit(1), F.length("value") - 1)
    pairs = samples.where(F.length("value") > 1).select(
        "is_random", F.explode(F.transform(places, lambda i: F.substring("value", i, 2))).alias("pair")
    )
    counts = {(r["is_random"], r["pair"]): r["count"] for r in pairs.groupBy("is_random", "pair").count().collect()}

    def chances(label: bool) -> list[float]:
        rows = [[counts.get((label, first + second), 0) for second in ALPHABET] for first in ALPHABET]
        total = sum(map(sum, rows)) + smoothing * len(ALPHABET)
        anywhere = [(sum(column) + smoothing) / total for column in zip(*rows, strict=True)]
        return [
            math.log((n + backoff * any_) / (sum(row) + backoff)) for row in rows for n, any_ in zip(row, anywhere, strict=True)
        ]

    return [round(r - o, 4) for r, o in zip(chances(True), chances(False), strict=True)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's character pairs; above 0 it looks random."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    cells = F.zip_with(
        F.slice(codes, 1, F.length(value) - 1), F.slice(codes, 2, F.length(value) - 1), lambda a, b: a * len(ALPHABET) + b
    )
    return F.aggregate(cells, F.lit(0.0), lambda total, cell: total + F.get(table, cell)) / (F.length(value) - 1)


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add to each document the secrets in its text.

    Returns (doc, base, spans): the document's own columns as a struct, the
    matches of the fixed patterns, and these together with strings of 20 or
    more characters that score above ``threshold`` and overlap none of them.
    A span has start, kind, end and value.

    NULL and empty texts have no spans; repeated documents each get theirs.
    """
    text = F.coalesce(F.col(f"doc.`{text_col}`"), F.lit(""))
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    based = docs.select(doc).select("doc", base_spans(text).alias("base"))

    def added(span: Column) -> Column:
        apart = ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return apart & (randomness(span["value"], ratios) > threshold)

    extra = F.filter(_spans(text, len(BASE_KINDS), *CANDIDATE), added)
    return based.select("doc", "base", F.sort_array(F.concat("base", extra)).alias("spans"))


def listed(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets by kind, a digest of the pattern matches, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_pair_ratios(labelled_strings(docs).union(random_strings(spark))))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc.doc_id",
        *[count(kind) for kind, _, _ in BASE_KINDS],
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
