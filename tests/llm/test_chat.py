"""Tests for chat formatting, using synthetic conversations."""

from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, size

from pumpjack.llm.chat import (
    ChatTemplate,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.support import with_conflicting_columns
from tests.support import frame, to_sorted_tuples

SCHEMA = "conv_id long, turn long, role string, text string"


def round_trip_conversations(spark, rows, template=ChatTemplate(), **options):
    """Format and re-parse the rows, returning each conversation's turns and loss texts across all its parts."""
    parts_df = format_chats(
        with_conflicting_columns(frame(spark, SCHEMA, *rows)), template, **options
    )
    parts_df = parts_df.orderBy(asc_nulls_last("block"), "part")
    parts_df = parts_df.select(
        "conv_id",
        parse_turns(parts_df.text, template),
        extract_loss_texts(parts_df.text, parts_df.loss_spans),
    )
    conversations = {}
    for conv_id, turns, loss_texts in parts_df.collect():
        conv_turns, conv_loss_texts = conversations.setdefault(conv_id, ([], []))
        conv_turns += map(tuple, turns)
        conv_loss_texts += loss_texts
    return conversations


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    turns_df = frame(
        spark, SCHEMA, (7, 1, "assistant", "né <|x"), (7, 0, "user", "🙂?")
    )
    assert to_sorted_tuples(
        format_chats(turns_df), "conv_id", "text", "loss_spans"
    ) == [
        (
            7,
            "<|im_start|>user\n🙂?<|im_end|>\n<|im_start|>assistant\nné <\\|x<|im_end|>\n",
            [(52, 59)],
        )
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "<|b|>", ("assistant", "tool"))]
)
def test_escaping_prevents_marker_injection_in_text_and_role(spark, template):
    texts = [
        "".join(parts)
        for parts in product(["<", "|", "\\", "n", "\n", template.turn_end], repeat=3)
    ]
    rows = [
        (i, turn, role, text)
        for i, text in enumerate(texts)
        for turn, role in enumerate([text, "assistant"])
    ]
    expected = {
        i: ([(text, text), ("assistant", text)], [text]) for i, text in enumerate(texts)
    }
    assert round_trip_conversations(spark, rows, template) == expected
    formatted_df = format_chats(frame(spark, SCHEMA, *rows), template)
    assert {text.count("<|") for (text,) in to_sorted_tuples(formatted_df, "text")} == {
        4
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é<|" * 700_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -1, None, None),
        (None, 0, "assistant", ""),
        (None, 1, "assistant", long_text),
    ]
    assert round_trip_conversations(spark, rows) == {
        1: (
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", "last"),
            ],
            ["last"],
        ),
        None: ([("assistant", ""), ("assistant", long_text)], ["", long_text]),
    }
    assert round_trip_conversations(spark, []) == {}


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [(1, min(turn, 40), "assistant", f"{turn:03}") for turn in range(100)]
    assert round_trip_conversations(
        spark, rows, part_turns=8
    ) == round_trip_conversations(spark, rows)
    parts_df = format_chats(frame(spark, SCHEMA, *rows), part_turns=8)
    assert parts_df.agg(F.max(size("loss_spans"))).first()[0] == 8


def test_rejects_markers_not_covered_by_escaping():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(turn_start="[INST]")
