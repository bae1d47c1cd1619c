"""Tests for spelling variant grouping against a brute-force pairwise comparison. All words are synthetic."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import explode, lit, sequence

from pumpjack.llm.spelling import assign_blocks, group_variants, extract_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_variants,
    with_conflicting_columns,
)
from tests.support import configured, frame, to_sorted_tuples


def expand_word_counts(spark, counts):
    counts_df = frame(spark, "word string, n int", *counts.items())
    return with_conflicting_columns(
        counts_df.withColumn("n", explode(sequence(lit(1), "n")))
    )


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS[:3], "ÉCOLIER, Straße1short under_scored Āabcdef"]
    )
    assert [word for _, word in to_sorted_tuples(extract_words(docs))] == [
        "abcdef",
        "scored",
        "straße",
        "Écolier",
    ]


def test_grouping_applies_min_ratio_breaks_ties_lexicographically_and_resolves_roots(
    spark,
):
    counts = {
        "wellbore": 3125,
        "wellbor": 625,
        "welbor": 125,
        "welbur": 25,
        "wolbur": 5,
        "wlelbore": 5,
    }
    counts |= {
        "wellbone": 626,
        "casinga": 50,
        "casingé": 50,
        "casing": 10,
        "casin": 99,
        "casings": 4,
        None: 9,
        "": 9,
    }
    assert to_sorted_tuples(group_variants(expand_word_counts(spark, counts))) == [
        ("casing", "casinga", "casinga", 10, 2, 50),
        ("casinga", None, "casinga", 50, 2, None),
        ("casingé", None, "casingé", 50, 2, None),
        ("welbor", "wellbor", "wellbore", 125, 2, 625),
        ("welbur", "welbor", "wellbore", 25, 2, 125),
        ("wellbone", None, "wellbone", 626, 1, None),
        ("wellbor", "wellbore", "wellbore", 625, 2, 3125),
        ("wellbore", None, "wellbore", 3125, 2, None),
        ("wlelbore", None, "wlelbore", 5, 0, None),
        ("wolbur", "welbur", "wellbore", 5, 1, 25),
    ]


@pytest.mark.parametrize("block_words", [1, 40, 10_000])
def test_block_splitting_does_not_drop_or_duplicate_pairs(spark, block_words):
    rng = random.Random(3)
    words = {
        "".join(rng.choices(rng.choice(["ab", "ab\x00é🙂"]), k=rng.randint(1, 9)))
        for _ in range(1500)
    }
    words |= {
        "x" * 9000,
        "x" * 9001,
        "x" * 4000 + "y" + "x" * 5000,
        "y" + "x" * 8998 + "y",
    }
    counts = {word: rng.choice([1, 1, 2, 5, 11, 25]) for word in sorted(words)}
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        actual = to_sorted_tuples(
            group_variants(expand_word_counts(spark, counts), 1, 1, 2, block_words)
        )
    assert actual == brute_force_variants(counts, min_ratio=2)


def test_block_size_is_bounded_for_words_with_long_shared_prefix(spark):
    words = [
        "commonbeginning" + "".join(suffix) for suffix in product("abcd", repeat=6)
    ]
    blocks_df = assign_blocks(
        frame(spark, "word string, n long", *((word, 1) for word in words)),
        block_words=64,
    )
    sizes = Counter(block for (block,) in blocks_df.select("block").collect())
    assert (
        max(sizes.values()) <= 64
        and sum(size**2 for size in sizes.values()) < len(words) ** 2 / 10
    )


def test_empty_input_returns_no_rows_and_min_ratio_allowing_cycles_is_rejected(spark):
    assert group_variants(extract_words(documents(spark, []))).count() == 0
    assert group_variants(extract_words(documents(spark, EDGE_CASE_TEXTS))).count() == 0
    with pytest.raises(ValueError, match="min_ratio"):
        group_variants(expand_word_counts(spark, {}), min_ratio=1)
