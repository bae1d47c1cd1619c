"""Tests for Stupid Backoff scoring against a brute-force n-gram count."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from pumpjack.llm.backoff import score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    ngrams,
    words_of,
)
from tests.support import frame, to_sorted_tuples


def brute_force_scores(texts, order, is_counted):
    tokenized = [words_of(text, lower=True) for text in texts]
    counts_by_doc = [
        Counter(ngram for n in range(1, order + 1) for ngram in ngrams(words, n))
        for words in tokenized
    ]
    counts_by_doc = [
        counts + Counter({(): len(tokenized[i])}) if is_counted(i) else Counter()
        for i, counts in enumerate(counts_by_doc)
    ]
    corpus_counts = sum(counts_by_doc, Counter())
    for words, doc_counts in zip(tokenized, counts_by_doc):
        score, matches = 0.0, [0] * (order + 1)
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, score = ngram[1:], score + math.log10(0.4)
            ngram_count = corpus_counts[ngram] - doc_counts[ngram]
            context_count = corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
            score += math.log10(
                ngram_count / context_count if ngram else 1 / (ngram_count + 1)
            )
            matches[len(ngram)] += 1
        yield len(words), pytest.approx(score), matches


def scores(docs, **options):
    return [
        (row["n_words"], row["log10_score"], row["matches"])
        for row in collect_sorted_by_id(score_documents(docs, **options))
    ]


def test_score_matches_hand_computed_value(spark):
    row = collect_sorted_by_id(
        score_documents(documents(spark, ["A b c z", "a b d b c"]))
    )[0]
    likelihood = 1 / 5 * 1 / 1 * (0.4 * 1 / 2) * (0.4**3 / 6)
    assert (row["matches"], row["perplexity"]) == (
        [1, 1, 2, 0],
        pytest.approx(likelihood**-0.25),
    )


@pytest.mark.parametrize(
    "order, block_bytes, max_fan_out", [(3, 1 << 20, 64), (1, 4000, 64), (4, 1500, 3)]
)
def test_scores_match_brute_force_regardless_of_partitioning(
    spark, order, block_bytes, max_fan_out
):
    rng = random.Random(order)
    vocabulary = ["the"] * 6 + [
        "The",
        "É",
        "é",
        "a" * 8,
        "a" * 9,
        "a" * 17,
        *generate_random_text(rng, 12).split(),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(70)),
    ]
    actual = scores(
        documents(spark, texts),
        order=order,
        block_bytes=block_bytes,
        max_fan_out=max_fan_out,
    )
    assert actual == list(brute_force_scores(texts, order, lambda i: True))


def test_model_trained_on_subset_scores_all_documents_including_long_text(spark):
    texts = [
        generate_random_text(random.Random(i), n_words, "abc")
        for i, n_words in enumerate([300, 300, 300, 200_000])
    ]
    actual = scores(
        documents(spark, texts),
        counted=when(col("doc_id") < 2, True),
        block_bytes=1 << 19,
    )
    assert actual == list(brute_force_scores(texts, 3, lambda i: i < 2))


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    other_rows = [
        (i, generate_random_text(random.Random(i), 4, "ab")) for i in range(1, 301)
    ]
    rows = [(0, "aa ab aa ab")] * 300 + other_rows
    scored_df = score_documents(
        frame(spark, "doc_id long, text string", *rows), block_bytes=20_000
    )
    actual = collect_sorted_by_id(scored_df.withColumn("task", spark_partition_id()))
    assert max(Counter(row["task"] for row in actual).values()) < 120
    expected = brute_force_scores([text for _, text in rows], 3, lambda i: True)
    assert [
        (row["n_words"], row["log10_score"], row["matches"]) for row in actual
    ] == list(expected)


def test_handles_null_ids_duplicates_and_empty_input(spark):
    docs = frame(spark, "doc_id long, text string", (None, None), (1, "a"), (1, "a"))
    assert to_sorted_tuples(score_documents(docs), "doc_id", "perplexity") == [
        (1, 1.0),
        (1, 1.0),
        (None, None),
    ]
    assert scores(documents(spark, [""])) == [(0, 0, [0, 0, 0, 0])]
    assert scores(documents(spark, [])) == []


def test_partition_count_does_not_grow_with_block_count(spark):
    docs = documents(
        spark, [generate_random_text(random.Random(i), 20) for i in range(300)]
    )
    assert {
        score_documents(docs, block_bytes=size).rdd.getNumPartitions()
        for size in (1000, 3000)
    } == {32}
