"""Tests for temperature-based source mixing: exponent selection, token budgets and document sampling."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pumpjack.llm.mixing import ADDED_COLUMNS, MixTarget, choose_exponent, mix_sources
from tests.llm.support import with_conflicting_columns
from tests.support import configured, frame, to_sorted_tuples

SCHEMA = "doc_id long, text string, source string"
SIZES = np.array([8100.0, 900.0, 100.0])
ONE_EACH = np.ones(3)
# Entropy of the normalised square roots of SIZES.
SQRT_WEIGHTS_ENTROPY = -sum(
    sqrt_size / 130 * math.log2(sqrt_size / 130) for sqrt_size in (90, 30, 10)
)


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["big"] * 810 + [None] * 90 + ["small"] * 10
    random.Random(0).shuffle(sources)
    return frame(
        spark, SCHEMA, *((i, "word " * 10, source) for i, source in enumerate(sources))
    )


def test_exponent_meets_target_entropy_subject_to_max_epochs():
    def get_exponent(**target_options):
        return choose_exponent(SIZES, ONE_EACH, MixTarget(**target_options))

    assert get_exponent(
        entropy_bits=SQRT_WEIGHTS_ENTROPY, max_epochs=100
    ) == pytest.approx(0.5)
    assert get_exponent(evenness=1, max_epochs=7) == pytest.approx(0.5)
    assert get_exponent(entropy_bits=9, max_epochs=100) == 0
    assert get_exponent(entropy_bits=0) == 1
    assert get_exponent(max_epochs=1) == pytest.approx(1)
    with pytest.raises(ValueError, match="epochs"):
        get_exponent(token_budget=40_000)


def test_fills_source_budgets_and_samples_documents_evenly(corpus):
    target = MixTarget(entropy_bits=SQRT_WEIGHTS_ENTROPY, max_epochs=100)
    rows = mix_sources(corpus, target, block_tokens=200).orderBy("position").collect()
    assert Counter(row.source for row in rows) == {"big": 630, None: 210, "small": 70}
    sample_counts = Counter((row.source, row.doc_id) for row in rows)
    assert {(source, count) for (source, _), count in sample_counts.items()} == {
        ("big", 1),
        (None, 2),
        (None, 3),
        ("small", 7),
    }
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert Counter(row.source for row in rows[:130]) == {
        "big": 90,
        None: 30,
        "small": 10,
    }


def test_mix_depends_on_seed_but_not_partitioning(spark, corpus):
    def collect_mix(docs, seed=0):
        return to_sorted_tuples(
            mix_sources(docs, block_tokens=200, seed=seed),
            "doc_id",
            "epoch",
            "position",
        )

    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_mix = collect_mix(corpus.repartition(5))
    assert repartitioned_mix == collect_mix(corpus) != collect_mix(corpus, seed=1)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a b", "x"),
        *[(1, "a b", "x")] * 2,
        (2, "w " * 300_000, "y"),
        (3, None, "z"),
        (4, "", "z"),
    ]
    docs = with_conflicting_columns(frame(spark, SCHEMA, *rows))
    mixed_df = mix_sources(docs.withColumn("Epoch", lit("old")), MixTarget(evenness=0))
    assert mixed_df.columns == [*docs.columns, *ADDED_COLUMNS]
    assert to_sorted_tuples(mixed_df, "doc_id", "n_tokens", "epoch") == [
        (1, 2, 0),
        (1, 2, 0),
        (2, 300_000, 0),
        (None, 2, 0),
    ]
    assert mix_sources(frame(spark, SCHEMA)).collect() == []


def test_heavily_duplicated_row_is_distributed_and_downsampled_uniformly(spark):
    docs = spark.range(3000).selectExpr(
        "if(id % 3 = 0, null, id) as doc_id", "'a b' as text", "'x' as source"
    )

    def get_duplicate_positions(df):
        mixed_df = mix_sources(df, MixTarget(token_budget=3000), block_tokens=60)
        return [
            position
            for (position,) in to_sorted_tuples(
                mixed_df.where("doc_id is null"), "position"
            )
        ]

    positions = get_duplicate_positions(docs)
    assert (
        np.histogram(positions, bins=5, range=(0, 1))[0].tolist()
        == [pytest.approx(100, abs=30)] * 5
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert get_duplicate_positions(docs.repartition(5)) == positions


def test_accepts_custom_token_counts(corpus):
    mixed_df = mix_sources(
        corpus, MixTarget(evenness=1, token_budget=30), tokens=lit(1)
    )
    assert to_sorted_tuples(mixed_df.groupBy("source").count()) == [
        ("big", 10),
        ("small", 10),
        (None, 10),
    ]


@pytest.mark.parametrize("max_epochs", [1.5, 50])
def test_weights_and_budgets_match_grid_search_over_exponents(spark, max_epochs):
    rng = random.Random(7)
    rows = [
        (i, "w " * rng.randint(0, 30), rng.choices("abcde", [60, 25, 9, 4, 2])[0])
        for i in range(1500)
    ]
    token_counts = {
        source: sum(
            len(text.split()) for _, text, doc_source in rows if doc_source == source
        )
        for source in "abcde"
    }
    total_tokens = sum(token_counts.values())

    def compute_weights(exponent):
        return {
            source: count**exponent / sum(n**exponent for n in token_counts.values())
            for source, count in token_counts.items()
        }

    def compute_entropy(exponent):
        return -sum(
            weight * math.log2(weight) for weight in compute_weights(exponent).values()
        )

    def is_feasible(exponent):
        epochs = max(
            total_tokens * weight / token_counts[source]
            for source, weight in compute_weights(exponent).items()
        )
        return (
            compute_entropy(exponent)
            <= 0.25 * compute_entropy(1) + 0.75 * compute_entropy(0)
            and epochs <= max_epochs
        )

    expected_weights = compute_weights(
        next(filter(is_feasible, (step / 20_000 for step in range(20_001))))
    )
    mixed_df = mix_sources(
        frame(spark, SCHEMA, *rows), MixTarget(max_epochs=max_epochs), block_tokens=300
    )
    assert to_sorted_tuples(mixed_df.groupBy("source", "weight").sum("n_tokens")) == [
        (
            source,
            pytest.approx(weight, abs=5e-5),
            pytest.approx(total_tokens * weight, abs=30 / 2 + 2),
        )
        for source, weight in expected_weights.items()
    ]
