"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) trained on the corpus itself.

A word's score is count(n-gram) / count(context) for the longest observed n-gram ending at that word, multiplied by
a constant for each backoff to a shorter n-gram. A document's own n-grams are subtracted from the counts
first (leave-one-out); otherwise they would all match. Every n-gram is counted, with no pruning.

Documents are hash-partitioned into blocks and exploded into n-grams within each block. The n-grams are joined
to the count table from `ngram_counts`, and the per-word log scores are summed per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from pumpjack.llm.buffers import (
    ROW_BYTES,
    chunk_slices,
    list_array,
    concat_ranges,
    row_sums,
    text_bytes,
)
from pumpjack.llm.frames import broadcast_if_small, map_texts, row_key, sanitize_text
from pumpjack.llm.ngram_counts import (
    SLICES_SCHEMA,
    HashRanges,
    join_counts,
    unpack_counts,
    count_distinct_keys,
)
from pumpjack.llm.words import Words, fold_case, count_occurrences_per_row
from pumpjack.operators.joins import drop_matching, keep_matching
from pumpjack.storage.scratch import Scratch

SCORES_SCHEMA = "n_words long, log10_score double, matches array<long>"
# The zero-length n-gram occurs once per word, so its count is the corpus word count.
EMPTY_NGRAM = np.zeros(1, np.uint64)


def score_documents(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    counted: Column | None = None,
    block_bytes: int = 8 << 20,
    max_fan_out: int = 8192,
) -> DataFrame:
    """Return one row per document: doc_id, n_words, log10_score, matches, perplexity.

    The model is trained on the rows where `counted` is true (all rows by default). Words are split on ASCII
    whitespace, with A to Z lowercased, and n-grams are identified by a 64-bit hash. A document's first words use
    the available context with no backoff penalty. A word that appears in no other document scores one backoff step
    from 1 / (word count of the other documents + 1). `matches[n]` counts the words whose longest observed n-gram
    has length n. `block_bytes` bounds per-task memory; neither it nor `max_fan_out` affects the result.

    A text that is null or has no words scores 0 and has a null perplexity. Long texts are not truncated.
    Duplicate rows are treated as separate documents. Null ids pass through, and other columns are ignored.
    Empty input returns no rows.
    """
    if order < 1 or not 0 < backoff <= 1 or max_fan_out < 2:
        raise ValueError(
            "order must be positive, backoff in (0, 1] and max_fan_out at least 2"
        )
    is_counted = lit(True) if counted is None else coalesce(counted, lit(False))
    texts = docs.select(
        "doc_id", is_counted.alias("counted"), sanitize_text()
    ).withColumn("size", octet_length("text"))
    texts, total_bytes = _with_unique_keys(texts)
    hash_ranges = HashRanges.at_least(math.ceil(total_bytes / block_bytes), max_fan_out)
    bucketed_df = texts.withColumn(
        "block", pmod("key", hash_ranges.size).cast("int")
    ).drop("key")
    blocks = hash_ranges.dealt(
        map_texts(bucketed_df, lambda: _compress, "packed binary"), "block"
    )

    def count_block(block: pa.Table) -> pa.Table:
        return hash_ranges.cut(
            block["block"][0].as_py(),
            0,
            *_build_count_table(list(_extract_ngrams(block, order))),
        )

    def score_block(block: pa.Table, packed_counts: pa.Table) -> pa.Table:
        chunks = list(_extract_ngrams(block, order))
        keys = _build_count_table(chunks)[0]
        corpus_counts = unpack_counts(packed_counts)
        scores = pa.concat_tables(
            chunk.score(keys, corpus_counts, backoff) for chunk in chunks
        )
        return scores.add_column(0, "doc_id", block["doc_id"])

    counts_df = join_counts(
        blocks.applyInArrow(count_block, SLICES_SCHEMA), hash_ranges
    )
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(SCORES_SCHEMA)])
    scored_df = blocks.cogroup(hash_ranges.dealt(counts_df, "target")).applyInArrow(
        score_block, schema
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _with_unique_keys(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a `key` column that is stable across reads, and their total size in bytes.

    Duplicate rows would share a key and skew one block. They get generated keys, materialized to keep them stable.
    """
    keyed_df = texts.withColumn("key", row_key())
    scratch = Scratch(texts.sparkSession)
    key_stats_df = keyed_df.groupBy("key").agg(
        count("*").alias("rows"), F.sum(col("size") + ROW_BYTES).alias("bytes")
    )
    total_bytes, max_rows_per_key = key_stats_df.agg(
        F.sum("bytes"), F.max("rows")
    ).first()
    if total_bytes and max_rows_per_key > 1:
        duplicate_keys = broadcast_if_small(
            scratch.keep(key_stats_df.where("rows > 1").select("key"))
        )
        rekeyed_df = keep_matching(keyed_df, duplicate_keys, "key").withColumn(
            "key", xxhash64(monotonically_increasing_id())
        )
        keyed_df = drop_matching(keyed_df, duplicate_keys, "key").unionByName(
            scratch.keep(rekeyed_df)
        )
    return keyed_df, total_bytes or 1


class _NgramChunk:
    """N-gram hashes for a chunk of documents: one per n-gram length and ending word."""

    def __init__(self, texts: pa.Array, counted: np.ndarray, order: int) -> None:
        data, offsets = text_bytes(texts)
        words = Words(fold_case(data), offsets)
        self.offsets = words.offsets
        self.n_words = words.counts
        self.by_length = words.ngrams(order)
        self.counted = np.repeat(counted, words.counts)

    def keys(self, mask: np.ndarray | bool = True) -> list[np.ndarray]:
        """Return the complete n-grams that end at the words selected by `mask`."""
        positions = concat_ranges(0, self.n_words)
        return [
            ngrams[mask & (positions >= context_length)]
            for context_length, ngrams in enumerate(self.by_length)
        ]

    def score(
        self, keys: np.ndarray, corpus_counts: np.ndarray, backoff: float
    ) -> pa.Table:
        """Score the documents from the corpus-wide counts of all their n-grams, returning a SCORES_SCHEMA table."""
        max_lengths = np.minimum(concat_ranges(1, self.n_words), len(self.by_length))
        context_counts = (
            corpus_counts[0] - np.repeat(self.n_words, self.n_words) * self.counted
        )
        match_lengths = np.zeros_like(max_lengths)
        ratios = 1 / (context_counts + 1)
        for length, ngrams in enumerate(self.by_length, 1):
            sort_indices = np.argsort(ngrams)
            other_doc_counts = np.empty(len(ngrams), np.int64)
            other_doc_counts[sort_indices] = corpus_counts[
                np.searchsorted(keys, ngrams[sort_indices])
            ]
            other_doc_counts -= (
                count_occurrences_per_row(ngrams, self.offsets) * self.counted
            )
            seen = np.flatnonzero((other_doc_counts > 0) & (max_lengths >= length))
            match_lengths[seen], ratios[seen] = (
                length,
                other_doc_counts[seen] / context_counts[seen],
            )
            context_counts = np.roll(other_doc_counts, 1)

        log_scores = np.log10(ratios) + (max_lengths - match_lengths) * math.log10(
            backoff
        )
        matches = np.column_stack(
            [
                row_sums(match_lengths == n, self.offsets)
                for n in range(len(self.by_length) + 1)
            ]
        )
        return pa.table(
            {
                "n_words": self.n_words,
                "log10_score": row_sums(log_scores, self.offsets, np.float64),
                "matches": list_array(
                    matches.ravel(), np.arange(len(matches) + 1) * matches.shape[1]
                ),
            }
        )


def _compress(texts: pa.Array) -> list[list[bytes]]:
    """Compress each text with zstd, which takes about a third less space than the shuffle codec alone."""
    compressor = zstandard.ZstdCompressor(level=1)
    return [[compressor.compress(text.as_buffer()) for text in texts]]


def _extract_ngrams(block: pa.Table, order: int) -> Iterator[_NgramChunk]:
    decompressor = zstandard.ZstdDecompressor()
    for chunk in chunk_slices(block["size"].to_numpy()):
        texts = [
            decompressor.decompress(compressed)
            for compressed in block["packed"][chunk].to_pylist()
        ]
        yield _NgramChunk(
            pa.array(texts, pa.large_binary()),
            block["counted"][chunk].to_numpy(),
            order,
        )


def _build_count_table(chunks: list[_NgramChunk]) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-grams (EMPTY_NGRAM first) and their frequencies in its counted documents."""
    keys, counts = count_distinct_keys(
        np.concatenate(
            [EMPTY_NGRAM, *(keys for chunk in chunks for keys in chunk.keys())]
        )
    )
    for chunk in chunks:
        excluded_keys, excluded_counts = count_distinct_keys(
            np.concatenate(chunk.keys(~chunk.counted))
        )
        counts[np.searchsorted(keys, excluded_keys)] -= excluded_counts
    counts[0] = sum(chunk.counted.sum() for chunk in chunks)
    return keys, counts
