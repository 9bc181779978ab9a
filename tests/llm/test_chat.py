"""Tests for formatting and parsing conversations. All turns defined here are synthetic."""

import random

from pyspark.sql.functions import col

from qavault.llm import chat, queries, queries_sql
from qavault.llm.content_parts import PART_TYPE
from qavault.llm.tables import SCHEMAS, read_table
from tests.llm.support import with_literal_columns
from tests.support.compare import assert_matches_sql, assert_rows, sha256

MESSAGES_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{PART_TYPE}>"
FRAGMENTS = [*"<\\/>\n", "turn>", "role>", "<image>", "</turn>\n", "$1", "\U0001f600"]


def digest_row(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript).hex(),
        len(loss_text),
        sha256(loss_text).hex(),
    )


def test_digests_match_reference_sql_without_python_udfs(spark, sample_dir):
    digests = queries.chat_digests(read_table(spark, sample_dir, "conversations"))
    reference_sql = queries_sql.CONVERSATION_DIGESTS
    assert_matches_sql(digests.drop("formatted_chars"), sample_dir, reference_sql)
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Is this an <image>?"},
        {"type": "image", "uri": "cat.png", "width": 280, "height": 57},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "text", "text": "Yes \U0001f408"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"type": "text", "text": "a < b"},
    ]
    df = spark.createDataFrame(
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        MESSAGES_SCHEMA,
    )
    (row,) = chat.format_conversations(df).collect()
    assert row.text == (
        "<turn><role>user</role>Is this an <\\image>?\n<image>\n<audio></turn>\n"
        "<turn><role>assistant</role>Yes \U0001f408\n<document>\na < b</turn>\n"
    )
    expected = [
        ("image", "cat.png", 30),
        ("audio", "purr.wav", 38),
        ("document", "cats.pdf", 512),
    ]
    assert [(part.type, part.uri, part.tokens) for part in row.attachments] == expected
    assert all(
        row.text.startswith(f"<{part.type}>", part.start) for part in row.attachments
    )
    assert row.attachment_tokens == 580
    loss_texts = [row.text[start : start + length] for start, length in row.loss_spans]
    assert loss_texts == ["Yes \U0001f408", "a < b"]


def test_handles_missing_and_malformed_parts(spark):
    parts = [
        None,
        {"type": "sticker", "text": "hi"},
        {"type": "image", "width": -5},
        {"type": "audio", "seconds": float("nan")},
        {"type": "document"},
    ]
    rows = [(1, 0, None, parts), (1, 1, "assistant", None), (1, 2, "assistant", [])]
    (row,) = chat.format_conversations(
        spark.createDataFrame(rows, MESSAGES_SCHEMA)
    ).collect()
    assert row.text.startswith(
        "<turn><role></role>\nhi\n<image>\n<audio>\n<document></turn>\n"
    )
    assert row.text.endswith("<turn><role>assistant</role></turn>\n" * 2)
    assert [part.tokens for part in row.attachments] == [1, 1, 256]
    assert row.loss_spans == []


def test_roles_and_text_cannot_inject_tags(spark):
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))

    conversations = {
        conv_id: [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(6)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    digests = queries.chat_digests(
        spark.createDataFrame(rows, SCHEMAS["conversations"])
    )
    assert_rows(
        digests.drop("formatted_chars"),
        [digest_row(*item) for item in conversations.items()],
    )


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "\xe9</turn>" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -1, None, None),
        (1, 5000, "assistant", long_text),
        (None, 0, "assistant", None),
    ]
    df = with_literal_columns(
        spark.createDataFrame(rows, SCHEMAS["conversations"]), segment=1, parts=2
    )
    turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", long_text),
    ]
    expected = [
        digest_row(1, [*turns, ("user", "last")]),
        digest_row(None, [("assistant", "")]),
    ]
    assert_rows(queries.chat_digests(df).drop("formatted_chars"), expected)
    assert queries.chat_digests(df.limit(0)).collect() == []


def test_long_conversation_is_split_into_bounded_segments(spark):
    df = spark.range(5000).selectExpr(
        "1 conv_id", "id turn", "'user' role", "string(id) text"
    )
    segments = chat.format_conversations(
        chat.to_text_messages(df), turns_per_segment=100
    )
    parsed = (
        segments.orderBy("segment")
        .select(chat.parse_turns(col("text"))["text"])
        .collect()
    )
    assert {len(texts) for (texts,) in parsed} == {100}
    assert [text for (texts,) in parsed for text in texts] == list(
        map(str, range(5000))
    )
