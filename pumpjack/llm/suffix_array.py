"""Build a suffix array and longest common prefix (LCP) array over many sequences using only DataFrame operations.

The input has one row per symbol: `at` (its position, consecutive within a sequence), `sequence` and
`symbol`. Every sequence must end with a unique sentinel symbol. Symbols are ordered by their hash.
Each pass is checkpointed to the shared scratch directory, so losing an executor costs at most part of one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id, when

from pumpjack.llm.frames import with_prefix_sum
from pumpjack.operators.joins import lookup
from pumpjack.operators.reshape import union_all
from pumpjack.storage.scratch import Scratch

SEQUENCE_WINDOW_SQL = "over (partition by sequence order by at)"


def with_suffix_array(symbols: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `rank`, `previous` and `lcp` to a materialized DataFrame of symbols.

    `rank` is the zero-based sort rank of the suffix starting at this row. `previous` is the position of the
    preceding suffix in sort order, and `lcp` is the length of their longest common prefix.
    """
    ranks = _sort_suffixes(symbols, scratch)
    adjacent_pairs = lookup(
        ranks.withColumn("above", col("rank") - 1),
        ranks,
        {"above": "rank"},
        {"previous": "at"},
    )
    suffixes = lookup(
        symbols, adjacent_pairs, "at", ["rank", "shared", "previous"], required=True
    )

    # An LCP is reducible if the suffixes one position earlier are also adjacent and share their first symbol: both
    # prefixes then end at the same position. Irreducible LCPs sum to O(n log n) (Karkkainen, Manzini and Puglisi, 2009).
    is_reducible = expr(
        f"lag(previous) {SEQUENCE_WINDOW_SQL} = previous - 1 and lag(shared) {SEQUENCE_WINDOW_SQL} > 0"
    )
    suffixes = scratch.keep(
        suffixes.withColumn("follows", coalesce(is_reducible, lit(False)))
    )
    with_mismatches = lookup(
        suffixes,
        _find_first_mismatches(suffixes.where("not follows and shared > 1"), symbols),
        "at",
    )
    prefix_end = expr(f"max(at + coalesce(difference, shared)) {SEQUENCE_WINDOW_SQL}")
    return scratch.keep(
        with_mismatches.withColumn("lcp", prefix_end - col("at")).drop(
            "shared", "follows", "difference"
        )
    )


def _sort_suffixes(symbols: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank suffixes by prefix doubling (Manber and Myers, 1993), processing fewer rows in each pass.

    A suffix with a final rank is carried forward, with `tied` null, only while a tied suffix precedes it in its sequence.
    Its LCP with the previous suffix in sort order is in [shared, 2 * shared).
    """
    initial = symbols.selectExpr(
        "at", "sequence", "0L as rank", "0 as shared", "xxhash64(symbol) as next"
    )
    passes = [scratch.keep(_split_ties(initial, 0, scratch))]
    prefix_length = 1
    while not passes[-1].where("tied").isEmpty():
        window_exprs = (
            f"lead(rank, {prefix_length}) {SEQUENCE_WINDOW_SQL} as next",
            f"bool_or(tied) {SEQUENCE_WINDOW_SQL} as is_needed",
        )
        with_next_rank = passes[-1].selectExpr("*", *window_exprs)
        reranked = _split_ties(with_next_rank.where("tied"), prefix_length, scratch)
        carried_forward = with_next_rank.where("is_needed and tied is not true").select(
            "at", "sequence", "rank", "shared"
        )
        passes.append(scratch.keep(union_all([reranked, carried_forward])))
        prefix_length *= 2
    return union_all(passes).where("not tied")


def _split_ties(suffixes: DataFrame, prefix_length: int, scratch: Scratch) -> DataFrame:
    """Break ties within each rank by `next`. Suffixes that remain tied share the lowest rank of their group.

    Only distinct (rank, next) pairs are sorted, so duplicate texts do not add to the cost of the sort.
    """
    pair_counts = (
        suffixes.groupBy("rank", "shared", "next")
        .count()
        .repartitionByRange("rank", "next")
    )
    # Range boundaries are sampled, so materialize the partition IDs before computing per-partition totals.
    partitioned = scratch.keep(pair_counts.withColumn("range", spark_partition_id()))
    rank_offsets = with_prefix_sum(
        partitioned, "move", "count", ["rank"], col("range"), ["next"]
    )
    return lookup(
        suffixes, rank_offsets, ["rank", "next"], ["move", "count"], required=True
    ).select(
        "at",
        "sequence",
        (col("rank") + col("move")).alias("rank"),
        when(col("move") > 0, prefix_length).otherwise(col("shared")).alias("shared"),
        (col("count") > 1).alias("tied"),
    )


def _find_first_mismatches(pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Find the first mismatch of adjacent suffixes within [shared, 2 * shared), the bounds from prefix doubling."""
    offsets = pairs.selectExpr(
        "at", "previous", "explode(sequence(shared, 2 * shared - 1)) as step"
    )
    probes = offsets.selectExpr(
        "at", "step", "at + step as own_at", "previous + step as other_at"
    )
    probes = lookup(probes, symbols, {"own_at": "at"}, {"own": "symbol"}, required=True)
    probes = lookup(
        probes, symbols, {"other_at": "at"}, {"other": "symbol"}, required=True
    )
    return (
        probes.where("own != other")
        .groupBy("at")
        .agg(F.min("step").alias("difference"))
    )
