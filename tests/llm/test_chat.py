"""Tests for chat formatting. All conversation turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit, size

from tests.comparing import assert_rows_equal
from tests.llm.corpus import assert_native_plan
from tillworth.llm.chat import (
    ChatTemplate,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from tillworth.sources.tables import create_local_df


def turns(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(dict.fromkeys(["turns", "pieces", "segment"], lit("other")))


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (1, 2, "assistant", "b🙂"),
        (1, 0, "user", "Hi"),
        (1, 3, "user", "<turn>"),
        (1, 1, "assistant", "a"),
    ]
    formatted = format_chats(turns(spark, rows))
    (row,) = formatted.collect()
    assert (
        row.text
        == r"<turn>user<text>Hi</turn><turn>assistant<text>a<text>b🙂</turn><turn>user<text>\1</turn>"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "a",
        "b🙂",
    ]
    assert_native_plan(formatted)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "\n", "<|im_end|>")]
)
def test_texts_containing_control_strings_round_trip(spark, template):
    rng, rows, expected = random.Random(3), [], []
    fragments = [
        *template.control_strings,
        r"\0",
        r"\3",
        "0",
        "1",
        "<",
        "turn>",
        "/",
        "é",
        "\n",
        "assistant",
    ]
    for conv_id in range(200):
        roles = rng.choices(
            ["user", "assistant", template.closing], k=rng.randint(1, 6)
        )
        conv_turns = [
            (role, "".join(rng.choices(fragments, k=rng.randrange(6))))
            for role in roles
        ]
        rows += [
            (conv_id, turn_index, *turn) for turn_index, turn in enumerate(conv_turns)
        ]
        expected.append(
            (
                conv_id,
                conv_turns,
                "".join(text for role, text in conv_turns if role == "assistant"),
            )
        )
    rng.shuffle(rows)
    text, spans = col("text"), col("loss_spans")
    formatted = format_chats(turns(spark, rows), template)
    actual = formatted.select(
        "conv_id", parse_turns(text, template), extract_loss_text(text, spans, template)
    ).collect()
    assert sorted(actual) == expected


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "x" * 2_000_000
    rows = [
        (None, None, "user", "last"),
        (None, 0, None, None),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
    ]
    expected = [
        (None, "<turn><text></turn>"),
        (None, "<turn>user<text>last</turn>"),
        (1, "<turn>user<text>a<text>a<text>b</turn>"),
        (2, f"<turn>user<text>{long_text}</turn>"),
    ]
    formatted = format_chats(turns(spark, [*rows, (2, 0, "user", long_text)]))
    assert (
        formatted.orderBy("conv_id", "segment").select("conv_id", "text").collect()
        == expected
    )
    assert format_chats(turns(spark, [])).isEmpty()


def test_splits_long_conversation_into_segments(spark):
    formatted = format_chats(
        turns(spark, [(1, turn_index, "user", "x") for turn_index in range(2500)])
    )
    assert_rows_equal(
        formatted.select("segment", size(parse_turns(col("text")))),
        [(0, 1024), (1, 1024), (2, 452)],
    )
