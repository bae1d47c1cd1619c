"""Quality filters with cutoffs calibrated to bound the false rejection rate.

The rules tighten together over a sequence of strictness levels (the `rung` column). The levels are fixed before
any label is seen, so all labelled documents form a holdout set. Each stratum advances while an exact binomial test
shows that its false rejection rate is within the limit (Learn then Test; Angelopoulos et al., 2021). Fixed-sequence
testing needs no correction across levels, and a Bonferroni correction makes the guarantee hold for all strata at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from pumpjack.llm.binomial import binomial_cdf, min_trials_for_bound, rate_upper_bound
from pumpjack.llm.buffers import (
    chunk_slices,
    release_memory,
    offsets_to_row_indices,
    row_sums,
    is_code_point_start,
    text_bytes,
)
from pumpjack.llm.frames import broadcast_if_small, sanitize_text
from pumpjack.llm.words import (
    Words,
    hash_spans,
    is_word_byte,
    is_ascii_upper,
    count_occurrences_per_row,
    salt_hashes,
)
from pumpjack.operators.joins import keep_matching, lookup
from pumpjack.storage.scratch import Scratch

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letters",
]
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
REPEAT_WINDOW = 3


class QualityRule(NamedTuple):
    """Rejects a document whose `signal` (SQL over COUNT_COLUMNS) exceeds a cutoff between `lenient` and `strict`."""

    name: str
    signal: str
    lenient: float
    strict: float


QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.1),
    QualityRule("capitals", "try_divide(n_capitals, n_letters)", 0.95, 0.4),
    QualityRule("non_letters", "1 - try_divide(n_letters, word_chars)", 0.9, 0.3),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 40.0, 12.0),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.5),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.5, 0.4),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Calibration settings: with probability `confidence`, no stratum rejects over `max_false_rejection` of good documents.

    Good documents are those whose true quality is 1 and that pass the base rules. The labelled ones must be a
    random sample of them. A stratum with too few labels to establish the bound uses only the base rules.
    With `pool_sparse`, such strata are calibrated together instead, and the guarantee holds only for the pool.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    pool_sparse: bool = False
    rules: tuple[QualityRule, ...] = QUALITY_RULES
    rungs: int = 20

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1
            and 0 < self.confidence < 1
            and self.rungs > 1
        ):
            raise ValueError(
                "the rate and the confidence must lie between 0 and 1, and there must be several rungs"
            )

    def cutoff(self, rule: QualityRule, level: Column) -> Column:
        """Interpolate a rule's cutoff from lenient at level 1 to strict at the last. Null at level 0, where no rule applies."""
        return when(
            level > 0,
            rule.lenient
            + (rule.strict - rule.lenient) * (level - 1) / (self.rungs - 1),
        )

    def broken_rules(self, level: Column) -> Column:
        """Return the names of the rules that a measured document violates at the given strictness level."""
        names = [
            when(expr(rule.signal) > self.cutoff(rule, level), rule.name)
            for rule in self.rules
        ]
        return array_compact(array(*names))


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return one row per document: doc_id, COUNT_COLUMNS, base_failed, kept, broken_rules, rung, risk_bound, pooled.

    Words are delimited by ASCII whitespace, and non-ASCII characters count as letters. `n_dup_lines` counts
    non-blank lines that duplicate an earlier line, and `n_repeat_words` counts the words covered by a repeated
    trigram. The base rules reject documents with fewer than 50 words or with more than half of their words repeated.

    Null text is treated as empty and fails the base rules. Long texts are not truncated. A signal equal to its cutoff
    passes. Null is a valid stratum, and a stratum with too few labels uses only the base rules. `risk_bound` is the
    upper confidence bound on the false rejection rate, computed from the stratum's own labels even if it is `pooled`.
    Null ids and duplicate rows are evaluated normally, and other columns are ignored. Empty input returns no rows.
    """
    metrics = Scratch(docs.sparkSession).keep(
        _measure_documents(docs, policy).drop("row")
    )
    evaluated = _apply_rules(
        metrics, _calibrate_strata(metrics, labels, policy), policy
    )
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "broken_rules",
        "rung",
        "risk_bound",
        "pooled",
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns. Texts are read twice but never shuffled."""
    evaluated = _apply_rules(
        _measure_documents(docs, policy),
        calibrate_cutoffs(docs, labels, policy),
        policy,
    )
    return evaluated.where("kept").select("row.*")


def calibrate_cutoffs(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return one row per labelled stratum: stratum, n_good, pooled, rung, risk_bound and the per-rule `cutoffs`.

    `labels` has doc_id and quality (1 is good). Null labels are ignored, and a document with conflicting labels
    counts as good. Duplicate texts count once because they are not independent samples.
    """
    return _calibrate_strata(_measure_documents(docs, policy), labels, policy)


def _measure_documents(docs: DataFrame, policy: QualityPolicy) -> DataFrame:
    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(pc.binary_length(texts).to_numpy()):
                yield pa.StructArray.from_arrays(
                    _compute_text_counts(*text_bytes(texts[chunk])), COUNT_COLUMNS
                )
        release_memory()

    # Mark the UDF nondeterministic, or Spark would inline it into later filters, each copy using its own Python worker.
    with_counts = docs.select(
        struct("*").alias("row"),
        "doc_id",
        col(policy.stratum).alias("stratum"),
        xxhash64("text").alias("digest"),
        compute_counts.asNondeterministic()(sanitize_text()).alias("counts"),
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_counts.select(
        "row", "doc_id", "stratum", "digest", "counts.*"
    ).withColumn("base_failed", base_failed)


def _apply_rules(
    metrics: DataFrame, calibration: DataFrame, policy: QualityPolicy
) -> DataFrame:
    defaults = {"rung": 0, "risk_bound": 0.0, "pooled": False}
    joined = lookup(
        metrics,
        broadcast_if_small(calibration),
        "stratum",
        list(defaults),
        nulls_match=True,
    )
    evaluated = joined.fillna(defaults).withColumn(
        "broken_rules", policy.broken_rules(col("rung"))
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def _calibrate_strata(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    scratch = Scratch(metrics.sparkSession)
    good_ids = labels.where(col("quality") == 1).select("doc_id").distinct()
    levels = sequence(lit(1), lit(policy.rungs))
    n_levels_passed = size(
        F.filter(levels, lambda level: size(policy.broken_rules(level)) == 0)
    )
    holdout = (
        keep_matching(metrics, good_ids, "doc_id")
        .groupBy("stratum", "digest")
        .agg(F.min(when(~col("base_failed"), n_levels_passed)).alias("passed"))
        .where(col("passed").isNotNull())
    )
    rejection_counts = {
        f"lost_{level}": count_if(col("passed") < level)
        for level in range(1, policy.rungs + 1)
    }
    count_aggs = [
        agg.alias(name)
        for name, agg in ({"n_good": count("*")} | rejection_counts).items()
    ]
    strata = scratch.keep(holdout.groupBy("stratum").agg(*count_aggs))

    alpha = (1 - policy.confidence) / max(strata.count(), 1)
    max_rate = policy.max_false_rejection
    strata = strata.withColumn(
        "pooled",
        lit(policy.pool_sparse)
        & (col("n_good") < min_trials_for_bound(max_rate, alpha)),
    )
    strata = strata.withColumn("own", when(~col("pooled"), col("stratum")))

    @arrow_udf("int")
    def select_level(totals: pa.Array, rejections: pa.Array) -> pa.Array:
        holdouts = zip(totals.to_pylist(), rejections.to_pylist())
        return pa.array(
            [_highest_safe_level(*counts, max_rate, alpha) for counts in holdouts],
            pa.int32(),
        )

    @arrow_udf("double")
    def compute_risk_bound(totals: pa.Array, rejections: pa.Array) -> pa.Array:
        holdouts = zip(totals.to_pylist(), rejections.to_pylist())
        return pa.array(
            [0.0 if k is None else rate_upper_bound(k, n, alpha) for n, k in holdouts],
            pa.float64(),
        )

    pools = strata.groupBy("pooled", "own").agg(
        F.sum("n_good").alias("n"), array(*map(F.sum, rejection_counts)).alias("lost")
    )
    calibrated = lookup(
        strata,
        pools,
        ["pooled", "own"],
        {"rung": select_level("n", "lost")},
        nulls_match=True,
    )
    risk_bound = compute_risk_bound(
        "n_good", get(array(*rejection_counts), col("rung") - 1)
    ).alias("risk_bound")
    cutoffs = struct(
        *[policy.cutoff(rule, col("rung")).alias(rule.name) for rule in policy.rules]
    )
    return scratch.keep(
        calibrated.select(
            "stratum", "n_good", "pooled", "rung", risk_bound, cutoffs.alias("cutoffs")
        )
    )


def _highest_safe_level(
    n_good: int, rejections_by_level: list[int], max_rate: float, alpha: float
) -> int:
    """Return the highest strictness level such that it and all lower levels pass the binomial test."""
    return len(
        list(
            takewhile(
                lambda n_rejected: binomial_cdf(n_rejected, n_good, max_rate) <= alpha,
                rejections_by_level,
            )
        )
    )


def _compute_text_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    words = Words(data, offsets)
    ngram_hashes = words.ngrams(REPEAT_WINDOW)[-1]
    repeat_ends = np.flatnonzero(
        (count_occurrences_per_row(ngram_hashes, words.offsets) > 1)
        & (words.place >= REPEAT_WINDOW - 1)
    )
    is_repeated = np.zeros(len(ngram_hashes), bool)
    is_repeated[repeat_ends[:, None] - np.arange(REPEAT_WINDOW)] = True
    n_lines, n_distinct_lines = _count_lines(data, offsets, words)
    return [
        words.counts,
        row_sums(is_word_byte(data) & is_code_point_start(data), offsets),
        row_sums(IS_SYMBOL.take(data), offsets),
        n_lines - n_distinct_lines,
        row_sums(is_repeated, words.offsets),
        n_lines,
        row_sums(is_ascii_upper(data), offsets),
        row_sums(is_ascii_upper(data & 0xDF) | (data >= 0xC0), offsets),
    ]


def _count_lines(
    data: np.ndarray, offsets: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct number of non-blank lines in each text."""
    newlines = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.append(offsets[:-1], newlines + 1))
    ends = np.sort(np.append(offsets[1:], newlines))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    line_offsets = np.searchsorted(starts, offsets)
    row_indices = offsets_to_row_indices(line_offsets)
    _, first_indices = np.unique(
        salt_hashes(hash_spans(data, starts, ends), row_indices), return_index=True
    )
    return np.diff(line_offsets), np.bincount(
        row_indices[first_indices], minlength=len(offsets) - 1
    )
