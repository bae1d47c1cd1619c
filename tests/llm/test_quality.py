"""Tests for quality metrics against a brute-force reference, and for the risk bound of calibrated cutoffs."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from pumpjack.llm.binomial import binomial_cdf, min_trials_for_bound, rate_upper_bound
from pumpjack.llm.quality import (
    QualityPolicy,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
)
from pumpjack.llm.queries import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    ngrams,
    with_conflicting_columns,
    words_of,
)
from tests.support import frame, to_sorted_tuples

SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def brute_force_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(ngrams(words, 3))
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(ngrams(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    half_repeated = "a b c " * 10 + generate_random_text(rng, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 49),
        generate_random_text(rng, 50),
        half_repeated,
        "x\n \n \nx\r\nx\n",
        "a\nb c\n" * 200_000,
    ]
    texts += [
        "".join(rng.choices("aAé#|\n\n  \t", k=rng.randint(0, 200))) for _ in range(300)
    ]
    docs = documents(spark, texts).withColumn("lang", lit("en"))
    for text, row in zip(
        texts,
        collect_sorted_by_id(evaluate_quality(docs, frame(spark, LABELS_SCHEMA))),
        strict=True,
    ):
        expected = brute_force_quality_metrics(text)
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] != row["base_failed"]


def test_binomial_bounds_are_exact():
    expected_cdf = sum(math.comb(40, k) * 0.1**k * 0.9 ** (40 - k) for k in range(4))
    assert binomial_cdf(3, 40, 0.1) == pytest.approx(expected_cdf)
    assert rate_upper_bound(3, 40, expected_cdf) == pytest.approx(0.1)
    assert rate_upper_bound(0, 59, 0.05) < 0.05 < rate_upper_bound(0, 58, 0.05)
    assert (min_trials_for_bound(0.05, 0.05), rate_upper_bound(5, 5, 0.05)) == (59, 1)
    assert rate_upper_bound(50_000, 5_000_000, 0.025) == pytest.approx(
        0.01 + 1.96 * math.sqrt(0.0099 / 5e6), rel=1e-3
    )


def test_each_stratum_gets_strictest_cutoffs_within_risk_bound(spark):
    rng = random.Random(1)
    symbol_limits = {"plain": 1, "code": 60}
    strata = [stratum for stratum in symbol_limits for _ in range(1200)]
    rows = [
        (i, generate_random_text(rng, 100) + "#" * rng.randrange(symbol_limits[s]), s)
        for i, s in enumerate(strata)
    ]
    noisy_rows = [
        (-i, generate_random_text(rng, 100) + "#" * 30, stratum)
        for i, stratum in enumerate(["plain", "code", "new"], 1)
    ]
    docs = frame(spark, SCHEMA, *rows, *noisy_rows)
    labels = frame(spark, LABELS_SCHEMA, *((i, 1) for i in range(0, 2400, 4)))

    code, plain = calibrate_cutoffs(docs, labels).orderBy("stratum").collect()
    assert (plain.rung, plain.risk_bound) == (20, pytest.approx(1 - 0.025 ** (1 / 300)))
    assert 0.55 < code.cutoffs.symbols < 0.65 and code.risk_bound <= 0.05
    evaluated_rows = collect_sorted_by_id(evaluate_quality(docs, labels))
    assert [row["broken_rules"] for row in evaluated_rows[:3]] == [[], [], ["symbols"]]
    assert sum(not row["kept"] for row in evaluated_rows[-1200:]) <= 0.05 * 1200


def test_strictness_level_matches_reference_binomial_tests(spark):
    rng = random.Random(4)
    strata = {"few": (70, 5), "clean": (95, 5), "noisy": (400, 18), "wild": (300, 70)}
    symbol_counts = {
        name: [int(rng.expovariate(1 / mean)) for _ in range(n)]
        for name, (n, mean) in strata.items()
    }
    rows = [
        (generate_random_text(rng, 100) + "#" * count, name)
        for name, counts in symbol_counts.items()
        for count in counts
    ]
    docs = frame(spark, SCHEMA, *((doc_id, *row) for doc_id, row in enumerate(rows)))

    def meets_risk_bound(counts, level):
        n = len(counts)
        n_rejected = sum(
            count / 100 > 1.0 + (0.1 - 1.0) * (level - 1) / 19 for count in counts
        )
        return sum(
            math.comb(n, k) * 0.05**k * 0.95 ** (n - k) for k in range(n_rejected + 1)
        ) <= 0.05 / len(strata)

    expected = {
        name: [
            *(meets_risk_bound(counts, level) for level in range(1, 21)),
            False,
        ].index(False)
        for name, counts in symbol_counts.items()
    }
    assert len(set(expected.values())) == 3
    assert (
        dict(
            to_sorted_tuples(
                calibrate_cutoffs(docs, docs.selectExpr("doc_id", "1 as quality")),
                "stratum",
                "rung",
            )
        )
        == expected
    )


def test_sparsely_labeled_language_retains_good_documents(spark):
    rng = random.Random(5)
    rows = [(i, generate_random_text(rng, 60), "ab"[i % 2]) for i in range(140)]
    rows += [
        (
            1000 + i,
            " ".join(word * 4 for word in generate_random_text(rng, 60).split()),
            "long",
        )
        for i in range(200)
    ]
    docs = frame(spark, SCHEMA, *rows)
    labels = frame(spark, LABELS_SCHEMA, *((row[0], 1) for row in rows[:145]))

    def evaluate_sparse_stratum(policy):
        evaluated_df = evaluate_quality(docs, labels, policy).where("doc_id >= 1000")
        return set(to_sorted_tuples(evaluated_df, "kept", "pooled", "risk_bound"))

    assert evaluate_sparse_stratum(QualityPolicy()) == {(True, False, 0.0)}
    (is_kept, is_pooled, risk_bound), *_ = sorted(
        evaluate_sparse_stratum(QualityPolicy(pool_sparse=True))
    )
    assert is_pooled and not is_kept and risk_bound > 0.5


def test_sparse_strata_pooling_is_opt_in_and_duplicates_count_once(spark):
    rng = random.Random(2)
    texts = [generate_random_text(rng, 60) for _ in range(90)]
    rows = [(i, texts[min(i, 89)], "a" if i < 45 else None) for i in range(400)]
    docs = frame(spark, SCHEMA, *rows)
    labels = frame(spark, LABELS_SCHEMA, *((i % 400, 1) for i in range(800)), (0, 0))
    columns = "stratum", "n_good", "pooled", "rung"
    pooled_df = calibrate_cutoffs(docs, labels, QualityPolicy(pool_sparse=True))
    assert to_sorted_tuples(pooled_df, *columns) == [
        ("a", 45, True, 20),
        (None, 45, True, 20),
    ]
    assert to_sorted_tuples(calibrate_cutoffs(docs, labels), *columns) == [
        ("a", 45, False, 0),
        (None, 45, False, 0),
    ]


def test_filter_preserves_columns_null_ids_and_duplicates(spark):
    valid_text = generate_random_text(random.Random(3), 60)
    docs = with_conflicting_columns(
        frame(
            spark,
            SCHEMA,
            (None, valid_text, None),
            (1, valid_text, "a"),
            (1, valid_text, "a"),
            (2, None, "a"),
        )
    )
    labels = frame(spark, LABELS_SCHEMA, (None, 1), (1, None), (1, 1), (2, 1))
    filtered_df = drop_low_quality(docs, labels)
    assert (filtered_df.columns, to_sorted_tuples(filtered_df, "doc_id")) == (
        docs.columns,
        [(1,), (1,), (None,)],
    )
    assert drop_low_quality(frame(spark, SCHEMA), labels).collect() == []


@pytest.mark.parametrize(("scale", "pool_sparse"), [("sf0.1", False), ("sf0.01", True)])
def test_filter_agrees_with_sample_labels_given_enough_labels(
    spark, data_dir, scale, pool_sparse
):
    docs, labels = (
        read_corpus_table(spark, str(data_dir / scale), name)
        for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs, labels, QualityPolicy(pool_sparse=pool_sparse)
    ).join(labels, "doc_id")
    pass_rates = dict(
        to_sorted_tuples(
            evaluated_df.where("not base_failed")
            .groupBy("quality")
            .agg(avg(col("kept").cast("int")))
        )
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05
