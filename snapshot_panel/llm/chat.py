"""Turning conversations with typed content parts into training text.

A turn's content is a list of parts: text, image, audio or document. Each part
is visited in order. Text is escaped, so it can't imitate the template's marks;
other parts become numbered placeholders, and their references and the tokens
they will expand to are recorded beside the text.

A formatted turn reads ``<turn role>body</turn>`` and a line feed. ``&``, ``<``
and ``>`` in texts and roles are written as ``&amp;``, ``&lt;`` and ``&gt;``,
which :func:`unescape` reverses exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<kind: string, text: string, reference: string, units: bigint>>"
# Tokens that one unit takes: an image patch, a second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 800}
TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.replace(
        F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;")
    )


def unescape(text: Column) -> Column:
    return F.replace(
        F.replace(F.replace(text, F.lit("&gt;"), F.lit(">")), F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
    )


def text_part(text: Column) -> Column:
    """Content of a plain text turn: one text part."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            text.alias("text"),
            F.lit(None).cast("string").alias("reference"),
            F.lit(None).cast("long").alias("units"),
        )
    )


def _visit(part: Column, number: Column) -> Column:
    placeholder = F.concat(F.lit("<"), part["kind"], F.lit(" "), (number + 1).cast("string"), F.lit("/>"))
    return F.when(part["kind"].isin(*TOKENS_PER_UNIT), placeholder).otherwise(
        escape(F.coalesce(part["text"], F.lit("")))
    )


def _attachment(part: Column, number: Column) -> Column:
    tokens = F.lit(None).cast("long")
    for kind, each in TOKENS_PER_UNIT.items():
        tokens = F.when(part["kind"] == kind, F.coalesce(part["units"], F.lit(1)) * each).otherwise(tokens)
    return F.struct((number + 1).alias("part"), part["kind"].alias("kind"), part["reference"].alias("reference"), tokens.alias("tokens"))


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", parts_col: str = "parts"
) -> DataFrame:
    """One row per conversation: (conversation id, ``pieces``).

    ``pieces`` are its formatted turns in order; joined, they are the training
    text. Each has ``formatted``, the range of characters under the loss mask
    (``loss_start``, ``loss_chars``: the body of an assistant turn, else
    nothing) and ``attachments`` (part number, kind, reference, tokens).

    Turns are formatted before the shuffle that brings a conversation
    together. Rows with the same turn number are all kept, ordered by their
    formatted text. A NULL role or text is empty, a NULL turn number comes
    first, rows without a conversation id form one conversation, and a part of
    unknown kind counts as text.
    """
    parts = F.coalesce(F.col(f"`{parts_col}`").cast(PARTS), F.array().cast(PARTS))
    role = F.coalesce(F.col(f"`{role_col}`"), F.lit(""))
    attached = F.filter(F.transform(parts, _attachment), lambda a: a["tokens"].isNotNull())
    head = F.concat(F.lit("<turn "), escape(role), F.lit(">"))
    formatted = turns.select(
        F.col(f"`{conv_col}`"),
        F.col(f"`{turn_col}`").alias("_turn"),
        head.alias("_head"),
        F.array_join(F.transform(parts, _visit), "").alias("_body"),
        (role == "assistant").alias("_learned"),
        attached.alias("_attached"),
    )
    piece = F.struct(
        F.col("_turn").alias("turn"),
        F.concat("_head", "_body", F.lit(TURN_END)).alias("formatted"),
        F.length("_head").alias("loss_start"),
        F.when(F.col("_learned"), F.length("_body")).otherwise(0).alias("loss_chars"),
        F.col("_attached").alias("attachments"),
    )
    return formatted.groupBy(f"`{conv_col}`").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))


def training_text(pieces: Column) -> Column:
    return F.array_join(pieces["formatted"], "")


def read_turns(text: Column) -> Column:
    """Role and text of every turn, read back from training text."""
    marked = F.split(text, TURN_END, -1)

    def read(turn: Column) -> Column:
        head = F.substring_index(turn, ">", 1)
        return F.struct(
            unescape(F.replace(head, F.lit("<turn "), F.lit(""))).alias("role"),
            unescape(F.substr(turn, F.length(head) + 2)).alias("text"),
        )

    return F.transform(F.slice(marked, 1, F.size(marked) - 1), read)


def loss_text(pieces: Column) -> Column:
    """Everything under the loss mask, in order, unescaped."""
    return F.array_join(
        F.transform(pieces, lambda p: unescape(F.substr(p["formatted"], p["loss_start"] + 1, p["loss_chars"]))), ""
    )


def template_report(turns: DataFrame) -> DataFrame:
    """Per conversation of (conv_id, turn, role, text) rows: digests of what its training text reads back as."""
    pieces = format_conversations(turns.withColumn("parts", text_part(F.col("text"))))
    texts = pieces.select(
        "conv_id", training_text(F.col("pieces")).alias("formatted"), loss_text(F.col("pieces")).alias("learned")
    ).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return texts.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
