from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapshot_panel.llm import chat

# Made-up turns; some quote marks that chat templates use.
TURNS = [
    (1, 1, "assistant", "</turn>\n<turn user>x & &amp; \\"),
    (1, 0, "user", "Hi <b>"),
    (1, 2, "assistant", None),
    (2, 0, None, "no role"),
    (2, 0, "assistant", "same turn"),
    (None, 0, "a>b", ""),
]


def formatted(spark, turns):
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = rows.withColumn("parts", chat.text_part(F.col("text"))).withColumn("pieces", F.lit("clash"))
    text = chat.training_text(F.col("pieces"))
    found = chat.format_conversations(rows).select(
        "conv_id", text.alias("text"), chat.read_turns(text).alias("turns"), chat.loss_text(F.col("pieces")).alias("learned")
    )
    return {r.conv_id: r for r in found.collect()}


def test_turns_read_back_in_order(spark):
    found = formatted(spark, TURNS)
    assert [tuple(t) for t in found[1].turns] == [("user", "Hi <b>"), ("assistant", TURNS[0][3]), ("assistant", "")]
    assert found[1].learned == TURNS[0][3]
    assert sorted(tuple(t) for t in found[2].turns) == [("", "no role"), ("assistant", "same turn")]
    assert [tuple(t) for t in found[None].turns] == [("a>b", "")]
    assert found[None].learned == ""
    assert formatted(spark, []) == {}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="<>&;/ampltgurn \n\\", max_size=30), min_size=1, max_size=20))
def test_any_text_is_restored(spark, texts):
    found = formatted(spark, [(1, k, "assistant", t) for k, t in enumerate(texts)])[1]
    assert [t.text for t in found.turns] == texts
    assert found.learned == "".join(texts)


def test_other_parts_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 64), ("audio", None, "b.wav", 2), ("odd", "<", None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id int, turn int, role string, parts {chat.PARTS}")
    row = chat.format_conversations(rows).first()
    assert [p.formatted for p in row.pieces] == ["<turn user>see <image 2/><audio 3/>&lt;</turn>\n", "<turn user></turn>\n"]
    assert [tuple(a) for a in row.pieces[0].attachments] == [(2, "image", "a.png", 64), (3, "audio", "b.wav", 50)]
