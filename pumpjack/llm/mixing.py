"""Temperature sampling: resample a corpus to upweight small sources.

A source's weight is its token share raised to an exponent, then normalized. An exponent of 1 keeps the original
distribution and 0 makes it uniform. Each source's token budget is its weight times the total budget. Its
documents are hash-partitioned into blocks, which are reshuffled every epoch and read until the budget is
reached. Sample counts of documents from the same source therefore differ by at most one.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from pumpjack.llm.frames import (
    WORD_PATTERN,
    broadcast_if_small,
    range_bucket,
    window_prefix_sum,
    with_prefix_sum,
)
from pumpjack.operators.joins import drop_matching, keep_matching, lookup
from pumpjack.storage.scratch import Scratch

ADDED_COLUMNS = ["n_tokens", "weight", "epoch", "position"]


@dataclass(frozen=True)
class MixTarget:
    """Target entropy and size of the mixture.

    The source weights target an entropy of `entropy_bits`. If it is not set, `evenness` interpolates between the
    entropy of the corpus (0) and that of uniform weights (1). The exponent is limited to [0, 1] and is increased
    until no source exceeds `max_epochs`. `token_budget` defaults to the token count of the corpus.
    """

    evenness: float = 0.75
    entropy_bits: float | None = None
    max_epochs: float = 4.0
    token_budget: int | None = None


def choose_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, target: MixTarget
) -> float:
    """Return the exponent that meets `target`, given the distinct positive source sizes and their frequencies."""
    total_tokens = float(sizes @ n_sources)
    budget = total_tokens if target.token_budget is None else target.token_budget
    if budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{budget:.0f} tokens take more than {target.max_epochs} epochs of the whole corpus"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        unnormalized = (sizes / total_tokens) ** exponent
        return unnormalized / (unnormalized @ n_sources)

    def compute_entropy(exponent: float) -> float:
        return (
            -(compute_weights(exponent) * np.log2(compute_weights(exponent)))
            @ n_sources
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= target.max_epochs

    target_entropy = target.entropy_bits
    if target_entropy is None:
        target_entropy = compute_entropy(1) + target.evenness * (
            compute_entropy(0) - compute_entropy(1)
        )
    return max(
        _bisect_exponent(lambda exponent: compute_entropy(exponent) <= target_entropy),
        _bisect_exponent(is_within_max_epochs),
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Binary search for the smallest exponent in [0, 1] that satisfies `predicate`, returning 1 if none does."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def allocate_source_budgets(
    sources: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add exponent, weight and budget to a table of `source_tokens` per source, dropping empty sources.

    Only the distinct sizes are collected to the driver. There are fewer than sqrt(2 * total tokens) of them,
    regardless of the number of sources.
    """
    sources = sources.where(col("source_tokens") > 0)
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, n_sources = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = choose_exponent(sizes, n_sources, target) if len(sizes) else 1.0
    budget = (
        math.fsum(sizes * n_sources)
        if target.token_budget is None
        else target.token_budget
    )
    weight = try_divide(
        F.pow("source_tokens", exponent), lit(math.fsum(sizes**exponent * n_sources))
    )
    allocation_cols = {
        "exponent": lit(exponent),
        "weight": weight,
        "budget": F.round(weight * budget).cast("long"),
    }
    return sources.withColumns(allocation_cols)


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = 1 << 15,
    seed: int = 0,
) -> DataFrame:
    """Resample documents, returning one row per sample with n_tokens, source weight, epoch and position appended.

    `tokens` is each row's token count and defaults to its word count. Each source meets its budget to within half
    a document. `position` runs from 0 to 1 over each source's budget, so sorting by it interleaves the sources at
    the target weights. The result is determined by the rows and the seed, regardless of row order or partitioning.
    Texts are shuffled by block, so a large source or a heavily duplicated row is spread over many tasks.

    A null source is treated as a regular source. Null, empty or negative sizes count as 0; such rows are sampled
    with their block, and a source with only such rows is dropped. Documents are never truncated. Null ids and
    duplicate rows are sampled normally, though rows that differ only in other columns may swap positions. Sources
    of equal size get equal weights. Added columns replace input columns of the same name. Empty input returns no rows.
    """
    token_count = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    keyed_docs = docs.select(
        struct("*").alias("row"),
        "source",
        greatest(token_count.cast("long"), lit(0)).alias("n_tokens"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    scratch = Scratch(docs.sparkSession)
    keyed_docs, doc_sizes = _with_unique_draws(keyed_docs, scratch)
    sources = doc_sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens"),
        ceil(F.sum(col("n_tokens") + 1) / block_tokens).alias("n_blocks"),
    )
    allocations = broadcast_if_small(
        scratch.keep(allocate_source_budgets(sources, target).where(col("budget") > 0))
    )

    def assign_blocks(df: DataFrame, *allocation_cols: str) -> DataFrame:
        joined = lookup(
            df,
            allocations,
            "source",
            ["n_blocks", *allocation_cols],
            required=True,
            nulls_match=True,
        )
        return joined.withColumn("block", xxhash64("source", pmod("draw", "n_blocks")))

    block_reads = scratch.keep(
        _schedule_block_reads(
            assign_blocks(doc_sizes, "source_tokens", "weight", "budget"), seed
        )
    )
    with_offsets = assign_blocks(keyed_docs).withColumn(
        "offset", window_prefix_sum("n_tokens", ["block"], ["draw", "n_tokens"])
    )
    midpoint = col("start") + col("offset") + col("n_tokens") / 2
    sampled = (
        with_offsets.join(block_reads, "block")
        .withColumn("position", midpoint / col("budget"))
        .where("position < 1")
    )
    return sampled.select(
        col("row").dropFields(*ADDED_COLUMNS).alias("row"), *ADDED_COLUMNS
    ).select("row.*", *ADDED_COLUMNS)


def _with_unique_draws(
    keyed_docs: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Make the sampling key `draw` unique using materialized tables, and return the rows with and without their payload.

    Duplicate rows would share a key and fill one block, which is sampled or skipped as a whole, so their keys are
    salted with a zero-based copy index. Its nondeterministic sort key is materialized first to survive executor loss.
    """
    doc_sizes = scratch.keep(keyed_docs.drop("row"))
    duplicate_keys = scratch.keep(
        doc_sizes.groupBy("draw").count().where("count > 1").select("draw")
    )
    if duplicate_keys.isEmpty():
        return keyed_docs, doc_sizes
    duplicate_keys = broadcast_if_small(duplicate_keys)
    numbering_cols = {"lot": xxhash64(monotonically_increasing_id()), "one": lit(1)}
    duplicates = scratch.keep(
        keep_matching(keyed_docs, duplicate_keys, "draw").withColumns(numbering_cols)
    )
    bucket = range_bucket(duplicates, col("lot"), 2.0**64)
    numbered = with_prefix_sum(
        duplicates, "copy", "one", ["source", "n_tokens", "draw"], bucket, ["lot"]
    )
    salted = scratch.keep(numbered.withColumn("draw", xxhash64("draw", "copy")))

    def replace_duplicates(df: DataFrame) -> DataFrame:
        return drop_matching(df, duplicate_keys, "draw").unionByName(
            salted.select(*df.columns)
        )

    return replace_duplicates(keyed_docs), replace_duplicates(doc_sizes)


def _schedule_block_reads(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) read that starts within its source's budget, with its starting token offset."""
    blocks = doc_sizes.groupBy(
        "source", "source_tokens", "weight", "budget", "block"
    ).agg(F.sum("n_tokens").alias("size"))
    epochs = sequence(lit(0), ceil(col("budget") / col("source_tokens")) - 1)
    block_reads = blocks.withColumn("epoch", explode(epochs))
    block_reads = block_reads.withColumn("turn", xxhash64(lit(seed), "epoch", "block"))
    bucket = range_bucket(block_reads, col("turn"), 2.0**64)
    permuted = with_prefix_sum(
        block_reads, "start", "size", ["source", "epoch"], bucket, ["turn", "block"]
    )
    scheduled = permuted.withColumn(
        "start", col("start") + col("epoch") * col("source_tokens")
    )
    return scheduled.where("start < budget").select(
        "block", "epoch", "start", "weight", "budget"
    )
