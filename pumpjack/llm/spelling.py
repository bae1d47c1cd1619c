"""Group rare spelling variants under frequent words at edit distance 1.

A single edit moves a word's letter-count vector by a squared distance of at most two. Words are grouped into blocks
of two adjacent lengths, and one multiplication of letter-count matrices gives all pairwise distances in a block.
The few candidate pairs within that distance are then verified character by character.

Each block covers the pairs whose first mismatch falls in a position range, initially the whole word. These pairs share
the prefix and suffix outside that range, so an oversized block can be split without missing any: halve the range and
regroup the words by the prefix and suffix outside each half. The cost is thus linear, not quadratic, in vocabulary size.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from pumpjack.llm.buffers import chunk_slices, group_offsets, rebatch_by_key
from pumpjack.llm.frames import broadcast_if_small, sanitize_text
from pumpjack.operators.joins import drop_matching, keep_matching, lookup
from pumpjack.operators.reshape import union_all
from pumpjack.storage.scratch import Scratch

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6
BLOCK_WORDS = 1024
STRIP_WORDS = 256
MAX_SQUARED_DISTANCE = 2
# A block holds words of `length` or `length + 1` characters and covers pairs whose first mismatch is in [low, high).
BLOCK_SHAPE_COLUMNS = ["length", "low", "high"]


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return a (doc_id, word) row for each maximal run of at least `min_length` Latin-1 letters, lowercasing only A-Z.

    Null or empty texts produce no rows, and long texts are not truncated. Null IDs and duplicate rows are preserved,
    and other columns are ignored.
    """
    matches = regexp_extract_all(
        sanitize_text(), lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
    )
    raw_words = docs.select("doc_id", explode(matches).alias("run"))
    is_ascii = octet_length("run") == F.length("run")
    slow_lowercase = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return raw_words.select(
        "doc_id", when(is_ascii, lower("run")).otherwise(slow_lowercase).alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 5,
    min_ratio: float = 5,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for each `word` that meets `min_length` and `min_count`.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point; `n_near` is the neighbor
    count. `form` is the most frequent neighbor, provided it occurs at least `min_ratio` times as often as the word, with
    ties broken by code point order. `root` is the end of the chain of forms, or the word itself if it has no form.

    Null and empty words are dropped, long words are not truncated, and duplicate rows count as separate occurrences.
    Other columns are ignored. Empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or words could be each other's forms"
        )
    scratch = Scratch(occurrences.sparkSession)
    word_counts = (
        occurrences.groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_count)
    )
    vocabulary = scratch.keep(word_counts).where(F.length("word") >= max(min_length, 1))

    both_directions = array(
        struct("word", "other", "other_n"),
        expr("struct(other as word, word as other, n as other_n)"),
    )
    edges = find_one_edit_pairs(vocabulary, block_words).select(inline(both_directions))
    top_neighbor = F.min(struct((-col("other_n")).alias("rarity"), "other", "other_n"))
    neighbor_stats = lookup(
        vocabulary,
        edges.groupBy("word").agg(
            count("*").alias("n_near"), top_neighbor.alias("best")
        ),
        "word",
    )
    form = when(col("best.other_n") >= min_ratio * col("n"), col("best"))
    words = neighbor_stats.select(
        "word",
        form["other"].alias("form"),
        "n",
        "n_near",
        form["other_n"].alias("form_n"),
    )
    words = scratch.keep(words.fillna(0, "n_near"))
    with_roots = lookup(words, _resolve_roots(words, min_ratio, scratch), "word")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each unordered pair at edit distance 1 in a (word, n) vocabulary once, as (word, n, other, other_n)."""

    def find_pairs_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for blocks in rebatch_by_key(batches, "block"):
            for start, end in pairwise(
                group_offsets(*(blocks[name] for name in BLOCK_SHAPE_COLUMNS))
            ):
                same_shape_blocks = blocks[start:end]
                for pair_indices in _find_pairs_in_blocks(same_shape_blocks):
                    columns = [
                        same_shape_blocks[name].take(rows)
                        for rows in pair_indices
                        for name in ("word", "n")
                    ]
                    yield pa.record_batch(columns, ["word", "n", "other", "other_n"])

    sorted_blocks = (
        assign_blocks(vocabulary, block_words)
        .repartition("block")
        .sortWithinPartitions(*BLOCK_SHAPE_COLUMNS, "block")
    )
    return sorted_blocks.mapInArrow(
        find_pairs_in_partition, "word string, n long, other string, other_n long"
    )


def assign_blocks(vocabulary: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Assign words to blocks, adding the `block` key and BLOCK_SHAPE_COLUMNS.

    Only a block covering a single position can exceed `block_words`. Its words differ in at most two letters,
    so its size is bounded by the square of the alphabet size.
    """
    scratch = Scratch(vocabulary.sparkSession)
    assignments = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) as length"
    )
    assignments = assignments.selectExpr("*", "0 as low", "length + 1 as high")
    midpoint_sql = "int((low + high) div 2)"
    split_range_sql = f"inline(array(struct(low, {midpoint_sql} as high), struct({midpoint_sql} as low, high)))"
    block_key_sql = "xxhash64(length, low, high, left(word, low), right(word, length - high)) as block"
    finalized = []
    while True:
        assignments = assignments.selectExpr("*", block_key_sql)
        block_sizes = assignments.where("high - low > 1").groupBy("block").count()
        oversized = scratch.keep(
            block_sizes.where(col("count") > block_words).select("block")
        )
        if oversized.isEmpty():
            return union_all([*finalized, assignments])
        oversized = broadcast_if_small(oversized)
        finalized.append(drop_matching(assignments, oversized, "block"))
        assignments = scratch.keep(
            keep_matching(assignments, oversized, "block")
        ).selectExpr("word", "n", "length", split_range_sql)


def _find_pairs_in_blocks(
    blocks: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs at edit distance 1. The batch must hold complete blocks of the same shape."""
    length, low, high = (blocks[name][0].as_py() for name in BLOCK_SHAPE_COLUMNS)
    words = blocks["word"].to_pylist()
    codes = _to_code_points(words, length + 1)
    reversed_codes = _to_code_points([word[::-1] for word in words], length + 1)
    word_lengths = np.count_nonzero(codes, axis=1)
    for left_rows, right_rows in _find_candidate_pairs(
        _count_letters(codes), group_offsets(blocks["block"]), word_lengths == length
    ):
        for chunk in chunk_slices(np.full(len(left_rows), codes[0].nbytes)):
            left, right = left_rows[chunk], right_rows[chunk]
            prefix_len = (codes[left] != codes[right]).argmax(axis=1)
            suffix_len = (reversed_codes[left] != reversed_codes[right]).argmax(axis=1)
            is_match = (
                (prefix_len + suffix_len >= word_lengths[right] - 1)
                & (low <= prefix_len)
                & (prefix_len < high)
            )
            yield left[is_match], right[is_match]


def _find_candidate_pairs(
    letter_counts: np.ndarray, block_offsets: np.ndarray, is_short: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each short word with words in its block within MAX_SQUARED_DISTANCE, computing the Gram matrix in row batches.

    Pairs of two long words are handled by the blocks in which those words have the shorter length.
    """
    squared_norms = (letter_counts * letter_counts).sum(axis=1)
    block_ids = np.repeat(np.arange(len(block_offsets) - 1), np.diff(block_offsets))
    short_rows = np.flatnonzero(is_short)
    for start in range(0, len(short_rows), STRIP_WORDS):
        batch = short_rows[start : start + STRIP_WORDS]
        block_rows = slice(
            block_offsets[block_ids[batch[0]]], block_offsets[block_ids[batch[-1]] + 1]
        )
        distances = (
            squared_norms[batch, None]
            + squared_norms[block_rows]
            - 2 * letter_counts[batch] @ letter_counts[block_rows].T
        )
        rows, columns = np.nonzero(distances <= MAX_SQUARED_DISTANCE)
        left = batch[rows]
        right = columns + block_rows.start
        is_candidate = (block_ids[left] == block_ids[right]) & (
            (left < right) | ~is_short[right]
        )
        yield left[is_candidate], right[is_candidate]


def _to_code_points(words: list[str], width: int) -> np.ndarray:
    """Encode each word as a zero-padded row of code points, offset by 1 so that 0 only means padding."""
    char_mask = np.arange(width) < np.fromiter(map(len, words), np.intp)[:, None]
    return (
        np.array(words, f"U{width}").view(np.uint32).reshape(char_mask.shape) + 1
    ) * char_mask


def _count_letters(codes: np.ndarray) -> np.ndarray:
    rows, columns = np.nonzero(codes)
    alphabet, letter_ids = np.unique(codes[rows, columns], return_inverse=True)
    counts = np.bincount(
        rows * len(alphabet) + letter_ids, minlength=len(codes) * len(alphabet)
    )
    return counts.reshape(len(codes), len(alphabet)).astype(np.float64)


def _resolve_roots(words: DataFrame, min_ratio: float, scratch: Scratch) -> DataFrame:
    """Find the root of each word that has a form by pointer jumping. Counts grow at every hop, so chains are short."""
    roots = words.where(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    [max_count_ratio] = words.agg(F.max("form_n") / F.min("n")).first()
    hops = 1
    max_chain_length = math.log(max_count_ratio or 1, min_ratio)
    while hops < round(max_chain_length):
        joined = lookup(roots, roots, {"root": "word"}, {"further": "root"})
        roots = scratch.keep(
            joined.select("word", coalesce("further", "root").alias("root"))
        )
        hops = 2 * hops
    return roots
