"""Format conversations as training text with a loss mask, assembled column by column in a single Arrow buffer.

A turn is rendered as `<start>role\\ntext<end>\\n`. Every special token begins with `<|`, so content is escaped
by inserting a backslash after each `<` that precedes `|` or a backslash. Unescaping removes one backslash
after each `<`. A newline in a role is encoded as `<`, a backslash and `n`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
)
from pyspark.sql.types import StructType

from pumpjack.llm.buffers import (
    binary_array,
    chunk_slices,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    text_bytes,
)
from pumpjack.llm.frames import sanitize_text

TURNS_PER_PART = 1024
PART_KEY = ["conv_id", "block", "part"]
FORMATTED_SCHEMA = "text string, loss_spans array<struct<start long, end long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The start and end markers of a turn, and the roles whose content contributes to the training loss."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = {self.turn_start, self.turn_end}
        if len(markers) < 2 or not all(
            re.fullmatch(r"<\|\w+\|>", marker) for marker in markers
        ):
            raise ValueError("turns need two different markers of the form <|name|>")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, block, part, text, loss_spans), using one shuffle.

    `loss_spans` are the code point ranges of `text` that hold the trained roles' content, excluding markers.
    A typical conversation produces one row. Longer ones are split across tasks into blocks of `part_turns` turn
    numbers, then into parts of at most `part_turns` rows. To rebuild the full text, concatenate the output rows
    ordered by block (nulls last) and part.

    A null role or text is treated as empty. Null turns sort last, ties are broken by role and text, and duplicate
    rows are preserved. Rows with a null conversation id form one conversation. Texts are never truncated, and
    other columns are ignored. Empty input returns no rows.
    """
    messages_df = turns.select(
        "conv_id",
        floor(col("turn") / part_turns).alias("block"),
        struct("turn", sanitize_text("role"), sanitize_text("text")).alias("message"),
    )
    row_index = (
        row_number().over(Window.partitionBy("conv_id", "block").orderBy("message")) - 1
    )
    parts_df = (
        messages_df.withColumn("part", floor(row_index / part_turns))
        .groupBy(*PART_KEY)
        .agg(
            sort_array(collect_list("message")).alias("messages"),
            F.sum(octet_length("message.role") + octet_length("message.text")).alias(
                "size"
            ),
        )
    )
    schema = StructType(
        parts_df.select(*PART_KEY).schema.fields
        + StructType.fromDDL(FORMATTED_SCHEMA).fields
    )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["size"].to_numpy()):
                keys = [batch[name][chunk] for name in PART_KEY]
                yield pa.record_batch(
                    [*keys, *_render_conversations(batch["messages"][chunk], template)],
                    schema.names,
                )

    return parts_df.mapInArrow(render_batches, schema)


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted text back into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substr(turn, lit(len(template.turn_start) + 1)), "\n", 2)
        role = replace(fields[0], lit("<\\n"), lit("\n"))
        return struct(_unescape(role).alias("role"), _unescape(fields[1]).alias("text"))

    return transform(
        array_remove(split(text, re.escape(template.turn_end) + "\n"), ""), parse_turn
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return an array of the unescaped texts covered by `loss_spans`."""
    return transform(
        loss_spans,
        lambda span: _unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring(
        pc.replace_substring(texts, "<\\", "<\\\\"), "<|", "<\\|"
    )


def _unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def _render_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> tuple[pa.Array, pa.Array]:
    """Return the rendered text and loss spans of each conversation.

    Each turn is a row of segments. Output offsets are computed from their lengths, so each column is copied only once.
    """
    messages = conversations.flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    segments = {
        "start": pa.repeat(template.turn_start, len(messages)),
        "role": pc.replace_substring(_escape(messages.field("role")), "\n", "<\\n"),
        "break": pa.repeat("\n", len(messages)),
        "content": _escape(messages.field("text")),
        "end": pa.repeat(template.turn_end + "\n", len(messages)),
    }
    n_segments = len(segments)
    content_index = list(segments).index("content")
    byte_offsets = lengths_to_offsets(
        np.column_stack(
            [pc.binary_length(column) for column in segments.values()]
        ).ravel()
    )
    char_offsets = lengths_to_offsets(
        np.column_stack(
            [pc.utf8_length(column) for column in segments.values()]
        ).ravel()
    )

    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for segment_index, column in enumerate(segments.values()):
        data, offsets = text_bytes(column)
        output[
            concat_ranges(byte_offsets[segment_index:-1:n_segments], np.diff(offsets))
        ] = data
    texts = binary_array(buffer, byte_offsets[turn_offsets * n_segments]).cast(
        pa.string()
    )

    is_trained = np.asarray(
        pc.is_in(messages.field("role"), pa.array(template.trained_roles, pa.string()))
    )
    text_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * n_segments], np.diff(turn_offsets)
    )
    bounds = [
        (char_offsets[boundary::n_segments] - text_starts)[is_trained]
        for boundary in (content_index, content_index + 1)
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return texts, list_array(
        spans, lengths_to_offsets(row_sums(is_trained, turn_offsets))
    )
