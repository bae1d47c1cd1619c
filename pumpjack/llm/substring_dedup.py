"""Exact substring deduplication: remove long repeated word sequences by matching documents against suffix automata.

The reference set is built from the corpus itself: one copy of each passage whose anchor occurs more than once (see
`passages`). It is sharded by anchor, so all copies of a window land in the same shard and each passage only needs
to be matched against one automaton. The matching statistics give the maximal repeated spans.

Automata for the most frequent passages are broadcast, up to a size limit, so documents are matched against them
without a shuffle. The number of repeats grows with the corpus, so the remaining shards stay in the tasks that build
them. There each distinct passage is matched once, and its spans are joined back to every document that contains it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from pumpjack.llm.automaton import SuffixAutomaton, build_repeat_automaton
from pumpjack.llm.buffers import (
    binary_array,
    chunk_slices,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    text_bytes,
)
from pumpjack.llm.frames import broadcast_if_small, map_chunks, row_key, sanitize_text
from pumpjack.llm.passages import Passages, gather_passage_words
from pumpjack.llm.words import Words
from pumpjack.operators.joins import keep_matching, lookup
from pumpjack.storage.scratch import Scratch

PASSAGE_KEY = ["anchor", "digest"]
# An anchor whose distinct passages exceed 1 / ANCHORS_PER_SHARD of a shard is skewed (CROWDED) and is split into windows.
ANCHORS_PER_SHARD = 16
# Anchors are ranked for broadcast by log2 of their passages' mean copy count, then by hash.
RANKS_PER_DOUBLING, CROWDED = 64, -1

# A broadcast shard: its sorted anchors, followed by the arrays of its automaton.
Shard = Sequence[np.ndarray]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Match threshold and sharding settings for substring deduplication. Only `min_words` affects the result.

    Attributes:
        min_words: Minimum length of a repeated word sequence to remove.
        shard_words: Average number of words per shard. Building an automaton takes about 500 bytes per word.
        broadcast_words: Maximum total words across all broadcast shards, at up to 60 bytes per word.
    """

    min_words: int = 35
    shard_words: int = 150_000
    broadcast_words: int = 500_000

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.shard_words < 1:
            raise ValueError("min_words and shard_words must be at least 1")

    def shard(self, n_words: int) -> Column:
        """Return the shard ID of each anchor for a reference set of `n_words` words."""
        return pmod("anchor", lit(max(math.ceil(n_words / self.shard_words), 1))).alias(
            "shard"
        )


def remove_repeated_spans(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove from `text` every sequence of `min_words` words that also occurs elsewhere, in the same or another document.

    All copies are removed, and matches are computed on the original input. Words are split on ASCII whitespace and
    compared without normalization. Each word is removed with its trailing whitespace. Adds or overwrites the columns
    `n_words`, `n_removed` and `removed_spans` (zero-based word offsets, end exclusive).

    Null texts stay null and, like empty texts, have no words. Long texts are not truncated. Duplicate rows count as
    repeats of each other, with or without an ID. All other columns are preserved. Empty input returns no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(row_key().alias("row"), sanitize_text())
    occurrences = _find_shared_anchor_occurrences(texts, repeats.min_words, scratch)
    reference = _build_reference_passages(texts, occurrences, repeats, scratch)

    words_by_rank = dict(
        sorted(reference.groupBy("rank").agg(F.sum("size")).collect(), reverse=True)
    )
    cumulative_words = dict(zip(words_by_rank, accumulate(words_by_rank.values())))
    broadcast_ranks = [
        rank
        for rank in words_by_rank
        if rank != CROWDED and cumulative_words[rank] <= repeats.broadcast_words
    ]
    is_broadcast = col("rank") >= min(broadcast_ranks, default=math.inf)
    shards = spark.sparkContext.broadcast(
        _fetch_automata(
            reference.where(is_broadcast),
            sum(map(words_by_rank.get, broadcast_ranks)),
            repeats,
        )
    )

    passage_spans = _match_in_shards(reference.where(~is_broadcast), repeats, scratch)
    span = struct((col("start") + col("skipped")).alias("start"), "length")
    spans = lookup(occurrences, passage_spans, PASSAGE_KEY, required=True).select(
        "row", "start", inline("spans")
    )
    spans = spans.groupBy("row").agg(collect_set(span).alias("spans"))

    @arrow_udf(
        "text string, n_words long, n_removed long, removed_spans array<struct<start long, end long>>"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch_texts, precomputed_spans in batches:
            for chunk in chunk_slices(pc.binary_length(batch_texts).to_numpy()):
                yield _remove_spans(
                    batch_texts[chunk],
                    precomputed_spans[chunk],
                    shards.value,
                    repeats.min_words,
                )

    nested_docs = lookup(
        docs.select(struct("*").alias("doc"), row_key().alias("row")), spans, "row"
    )
    nested_docs = nested_docs.select(
        "doc", remove_spans_udf(sanitize_text("doc.text"), "spans").alias("cut")
    )
    doc = col("doc").withField(
        "text", when(col("doc.text").isNotNull(), col("cut.text"))
    )
    for name in ("n_words", "n_removed", "removed_spans"):
        doc = doc.withField(name, col("cut")[name])
    return nested_docs.select(doc.alias("doc")).select("doc.*")


def _find_shared_anchor_occurrences(
    texts: DataFrame, window_size: int, scratch: Scratch
) -> DataFrame:
    """Return (anchor, digest, row, start, size) for each passage occurrence whose anchor appears more than once."""

    def extract_passages(chunk: pa.RecordBatch) -> list:
        words = Words(*text_bytes(chunk["text"]))
        passages = Passages(words, window_size)
        return [
            passages.anchors,
            passages.digests,
            chunk["row"].take(passages.rows),
            words.place[passages.firsts],
            passages.sizes,
        ]

    with Scratch(texts.sparkSession) as temp_scratch:
        occurrences = temp_scratch.keep(
            map_chunks(
                texts,
                extract_passages,
                "anchor long, digest long, row long, start int, size int",
            )
        )
        shared_anchors = occurrences.groupBy("anchor").count().where(col("count") > 1)
        return scratch.keep(keep_matching(occurrences, shared_anchors, "anchor"))


def _build_reference_passages(
    texts: DataFrame,
    occurrences: DataFrame,
    repeats: SubstringDedupConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return (anchor, digest, copies, size, rank, words) for each distinct passage, read from one of its occurrences."""
    first_occurrence = F.min(struct("row", "start", "size")).alias("first")
    distinct_passages = (
        occurrences.groupBy(*PASSAGE_KEY)
        .agg(count("*").alias("copies"), first_occurrence)
        .select(*PASSAGE_KEY, "copies", "first.*")
    )
    rank = floor(log2(avg("copies"))) * RANKS_PER_DOUBLING + pmod(
        F.hash("anchor"), lit(RANKS_PER_DOUBLING)
    )
    is_skewed = F.sum("size") * ANCHORS_PER_SHARD > repeats.shard_words
    anchor_ranks = distinct_passages.groupBy("anchor").agg(
        when(is_skewed, CROWDED).otherwise(rank).alias("rank")
    )
    fields = [*PASSAGE_KEY, "copies", "size", "rank"]
    passage_list = collect_list(struct("start", *fields))

    def read_passage_words(chunk: pa.RecordBatch) -> list:
        words = Words(*text_bytes(chunk["text"]))
        passages = chunk["wanted"].flatten()
        passage_starts = (
            words.offsets[pc.list_parent_indices(chunk["wanted"])]
            + passages.field("start").to_numpy()
        )
        hashes, offsets = gather_passage_words(
            words, passage_starts, passages.field("size").to_numpy()
        )
        return [
            *map(passages.field, fields),
            binary_array(hashes, offsets * hashes.itemsize),
        ]

    with Scratch(texts.sparkSession) as temp_scratch:
        passages_by_row = (
            lookup(distinct_passages, anchor_ranks, "anchor")
            .groupBy("row")
            .agg(sort_array(passage_list).alias("wanted"))
        )
        passages_by_row = temp_scratch.keep(passages_by_row)
        source_texts = keep_matching(
            texts, broadcast_if_small(passages_by_row.select("row")), "row"
        ).dropDuplicates(["row"])
        schema = (
            "anchor long, digest long, copies long, size int, rank long, words binary"
        )
        return scratch.keep(
            map_chunks(
                source_texts.join(passages_by_row, "row"), read_passage_words, schema
            )
        )


def _unpack_shard(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(shard["words"].combine_chunks())
    return data.view(np.uint64), offsets // 8, shard["copies"].to_numpy()


def _fetch_automata(
    reference: DataFrame, n_words: int, repeats: SubstringDedupConfig
) -> list[Shard]:
    """Build one automaton per shard on the executors and collect them to the driver. `reference` must be bounded in size."""

    def build_shard(shard: pa.Table) -> pa.Table:
        arrays = {
            "anchors": np.unique(shard["anchor"].to_numpy()),
            **build_repeat_automaton(*_unpack_shard(shard))._asdict(),
        }
        return pa.table(
            {
                name: list_array(values, [0, len(values)])
                for name, values in arrays.items()
            }
        )

    schema = "anchors array<long>, edges array<long>, targets array<int>, links array<int>, lengths array<int>"
    automata = (
        reference.groupBy(repeats.shard(n_words))
        .applyInArrow(build_shard, schema)
        .toArrow()
    )
    return [
        [column[row].values.to_numpy() for column in automata.columns]
        for row in range(automata.num_rows)
    ]


def _match_in_shards(
    reference: DataFrame, repeats: SubstringDedupConfig, scratch: Scratch
) -> DataFrame:
    """Return the repeated `spans` of each passage as a word offset (`skipped`) and a `length`."""
    window_size = repeats.min_words

    def match_shard(shard: pa.Table) -> pa.Table:
        words, offsets, copies = _unpack_shard(shard)
        starts, lengths = build_repeat_automaton(
            words, offsets, copies
        ).maximal_matches(words, offsets, window_size)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        span_columns = {"skipped": starts - offsets[rows], "length": lengths}
        return pa.table(
            {name: shard[name].take(rows) for name in [*PASSAGE_KEY, "is_window"]}
            | span_columns
        )

    # Split skewed anchors: each window becomes its own passage, re-keyed so that only identical windows share an anchor.
    skewed = reference.where(col("rank") == CROWDED)
    exploded = skewed.withColumn(
        "shift", explode(sequence(lit(0), col("size") - window_size))
    )
    windows = exploded.withColumn(
        "words", substring("words", 8 * col("shift") + 1, 8 * window_size)
    ).withColumns(
        {
            "home": struct(*PASSAGE_KEY),
            "anchor": xxhash64("words"),
            "digest": col("anchor"),
            "is_window": lit(True),
        }
    )
    distinct_windows = windows.groupBy(*PASSAGE_KEY, "is_window", "words").agg(
        F.sum("copies").alias("copies")
    )
    distinct_windows = scratch.keep(
        distinct_windows.withColumn("size", lit(window_size))
    )
    non_skewed = (
        reference.where(col("rank") != CROWDED)
        .drop("rank")
        .withColumn("is_window", lit(False))
    )
    passages = non_skewed.unionByName(distinct_windows)

    shards = passages.groupBy(
        repeats.shard(passages.agg(F.sum("size")).first()[0] or 0)
    )
    matches = shards.applyInArrow(
        match_shard,
        "anchor long, digest long, is_window boolean, skipped long, length long",
    )
    matches = scratch.keep(matches)
    window_spans = keep_matching(
        windows, matches.where("is_window"), PASSAGE_KEY
    ).selectExpr("home.*", "shift", str(window_size))
    spans = matches.where("not is_window").drop("is_window").union(window_spans)
    return spans.groupBy(*PASSAGE_KEY).agg(
        collect_list(struct("skipped", "length")).alias("spans")
    )


def _iter_shard_matches(
    words: Words, shards: Sequence[Shard], window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starts and lengths of the spans each shard matches, skipping passages whose anchor is not in the shard."""
    passages = Passages(words, window_size)
    for anchors, *arrays in shards:
        in_shard = (
            anchors[
                np.searchsorted(anchors, passages.anchors).clip(max=len(anchors) - 1)
            ]
            == passages.anchors
        )
        passage_starts = passages.firsts[in_shard]
        sizes = passages.sizes[in_shard]
        starts, lengths = SuffixAutomaton(*arrays).maximal_matches(
            *gather_passage_words(words, passage_starts, sizes), window_size
        )
        yield concat_ranges(passage_starts, sizes)[starts], lengths


def _remove_spans(
    texts: pa.Array,
    precomputed_spans: pa.Array,
    shards: Sequence[Shard],
    window_size: int,
) -> pa.Array:
    """Remove from the texts both the spans precomputed by other tasks and those matched by the broadcast shards."""
    data, offsets = text_bytes(texts)
    words = Words(data, offsets)
    spans = precomputed_spans.flatten()
    is_removed = np.zeros(len(words.hashes), bool)
    precomputed_starts = (
        words.offsets[pc.list_parent_indices(precomputed_spans).to_numpy()]
        + spans.field("start").to_numpy()
    )
    for starts, lengths in [
        (precomputed_starts, spans.field("length").to_numpy()),
        *_iter_shard_matches(words, shards, window_size),
    ]:
        is_removed[concat_ranges(starts, lengths)] = True

    continues_span = is_removed & np.roll(is_removed, 1) & (words.place > 0)
    first_words = np.flatnonzero(is_removed & ~continues_span)
    last_words = np.flatnonzero(is_removed & ~np.roll(continues_span, -1))
    span_offsets = np.searchsorted(first_words, words.offsets)
    text_ends = np.repeat(offsets[1:], np.diff(span_offsets))
    byte_lengths = (
        np.minimum(np.append(words.starts, len(data))[last_words + 1], text_ends)
        - words.starts[first_words]
    )
    deduplicated = binary_array(
        np.delete(data, concat_ranges(words.starts[first_words], byte_lengths)),
        offsets - lengths_to_offsets(byte_lengths)[span_offsets],
    )
    span_bounds = pa.StructArray.from_arrays(
        [words.place[first_words], words.place[last_words] + 1], ["start", "end"]
    )
    fields = [
        deduplicated.cast(pa.string()),
        words.counts,
        row_sums(is_removed, words.offsets),
        list_array(span_bounds, span_offsets),
    ]
    return pa.StructArray.from_arrays(
        fields, ["text", "n_words", "n_removed", "removed_spans"]
    )
