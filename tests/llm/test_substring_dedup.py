"""Tests for substring deduplication against brute-force n-gram counts. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pumpjack.llm import substring_dedup
from pumpjack.llm.automaton import build_repeat_automaton
from pumpjack.llm.buffers import lengths_to_offsets
from pumpjack.llm.substring_dedup import SubstringDedupConfig, remove_repeated_spans
from pumpjack.llm.words import mix64
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    ngrams,
    words_of,
)
from tests.support import frame, to_sorted_tuples

BROADCAST_CONFIGS = {
    "all broadcast": {},
    "none broadcast": dict(broadcast_words=0, shard_words=20_000),
    "some broadcast and some crowded": dict(broadcast_words=1500, shard_words=1000),
}


def brute_force_removed_positions(texts, window_size):
    counts = Counter(
        window for text in texts for window in ngrams(words_of(text), window_size)
    )
    starts = [
        [
            pos
            for pos, window in enumerate(ngrams(words_of(text), window_size))
            if counts[window] > 1
        ]
        for text in texts
    ]
    return [
        sorted({pos + offset for pos in doc_starts for offset in range(window_size)})
        for doc_starts in starts
    ]


def assert_matches_brute_force(spark, texts, config):
    actual = collect_sorted_by_id(
        remove_repeated_spans(documents(spark, texts), config)
    )
    for row, text, removed_positions in zip(
        actual,
        texts,
        brute_force_removed_positions(texts, config.min_words),
        strict=True,
    ):
        spans, removed_set = row["removed_spans"], set(removed_positions)
        assert [
            pos for span in spans for pos in range(span["start"], span["end"])
        ] == removed_positions
        assert all(
            first["end"] < second["start"] for first, second in zip(spans, spans[1:])
        )
        assert (row["n_words"], row["n_removed"]) == (
            len(words_of(text)),
            len(removed_positions),
        )
        assert words_of(row["text"]) == [
            word for pos, word in enumerate(words_of(text)) if pos not in removed_set
        ]
        assert (removed_positions or row["text"] == text) and all(
            row[name] == "extra" for name in CONFLICTING_COLUMNS
        )
    return actual


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_equal_longest_repeated_suffix_lengths(seed):
    rng = random.Random(seed)
    rows, probes = (
        [rng.choices(range(seed % 4 + 1), k=rng.randint(0, 14)) for _ in range(6)]
        for _ in "ab"
    )
    copies = rng.choices([1, 1, 1, 2], k=len(rows))
    counts = Counter(
        ngram
        for row, n in zip(rows, copies)
        for size in range(1, 15)
        for ngram in ngrams(row, size) * n
    )
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if counts[tuple(probe[start:end])] > 1
            ),
            default=0,
        )
        for probe in probes
        for end in range(1, len(probe) + 1)
    ]

    def flatten_and_hash(sequences):
        return mix64(np.array(sum(sequences, []), np.uint64) + 1), lengths_to_offsets(
            [len(row) for row in sequences]
        )

    assert (
        build_repeat_automaton(*flatten_and_hash(rows), np.array(copies))
        .matching_statistics(*flatten_and_hash(probes))
        .tolist()
        == expected
    )


@pytest.mark.parametrize("division", BROADCAST_CONFIGS)
def test_removes_all_copies_of_long_spans_for_each_broadcast_config(spark, division):
    rng = random.Random(1)
    book = generate_random_text(rng, 30_000).split()
    footer = generate_random_text(rng, 40)
    slogan = generate_random_text(rng, 34)
    quotes = [
        " ".join(book[100 * size : 101 * size]) for size in (34, 35, 36, 58, 59, 99)
    ]
    pages = [
        f"{generate_random_text(rng, 30)}\n{rng.choice([footer, slogan])}\t{generate_random_text(rng, n % 40)}"
        for n in range(150)
    ]
    passage, left_text, right_text = (generate_random_text(rng, 36) for _ in range(3))
    repetition_cases = [
        "a " * 35,
        "b " * 36,
        "c d e " * 400,
        f"{passage} x {passage}",
        footer.upper(),
        footer.replace(" ", " \r\n"),
    ]
    cross_document_cases = [
        left_text,
        right_text,
        " ".join(left_text.split()[16:] + right_text.split()[:20]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(book),
        *quotes,
        *pages,
        *repetition_cases,
        *cross_document_cases,
    ]
    actual = assert_matches_brute_force(
        spark, texts, SubstringDedupConfig(**BROADCAST_CONFIGS[division])
    )
    assert [row["n_removed"] for row in actual[len(EDGE_CASE_TEXTS) :][:7]] == [
        287,
        0,
        35,
        36,
        58,
        59,
        99,
    ]


@pytest.mark.parametrize(("min_words", "n_words"), [(1, 3000), (4, 8), (11, 2)])
def test_handles_dense_repeats_from_small_vocabulary(spark, min_words, n_words):
    rng = random.Random(min_words)
    texts = [
        " ".join(f"é{rng.randrange(n_words)}" for _ in range(rng.randint(0, 60)))
        for _ in range(80)
    ]
    assert_matches_brute_force(
        spark,
        texts,
        SubstringDedupConfig(min_words, shard_words=2000, broadcast_words=200),
    )


def test_preserves_whitespace_before_spans_and_counts_duplicate_rows_as_repeats(spark):
    rows = [
        (None, "p q r"),
        (None, "p q r"),
        (None, " x\n\na b  c\ty\n"),
        (1, "a b c"),
        (1, "z a b c "),
        (2, None),
    ]
    docs = frame(spark, "doc_id long, text string", *rows).withColumn(
        "n_words", lit("replaced")
    )
    for broadcast_config in BROADCAST_CONFIGS.values():
        deduplicated_df = remove_repeated_spans(
            docs, SubstringDedupConfig(3, **broadcast_config)
        )
        assert to_sorted_tuples(deduplicated_df, "doc_id", "text", "n_words") == [
            (1, "", 3),
            (1, "z ", 4),
            (2, None, 0),
            (None, "", 3),
            (None, "", 3),
            (None, " x\n\ny\n", 5),
        ]


def test_broadcast_respects_size_limit_and_prioritizes_most_repeated_passage(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_fetch = substring_dedup._fetch_automata
    captured = {}

    def fetch_spy(reference_df, n_words, config):
        captured.update(
            copies=reference_df.agg(F.max("copies")).first()[0],
            shards=original_fetch(reference_df, n_words, config),
        )
        return captured["shards"]

    monkeypatch.setattr(substring_dedup, "_fetch_automata", fetch_spy)
    texts = [generate_random_text(rng, 300) for _ in range(30)] * 2 + [
        generate_random_text(rng, 60)
    ] * 100
    assert_matches_brute_force(spark, texts, SubstringDedupConfig(broadcast_words=2000))
    assert captured["copies"] == 100
    assert (
        0
        < sum(array.nbytes for shard in captured["shards"] for array in shard)
        <= 60 * 2000
    )


@pytest.mark.parametrize("texts", [[], [None], EDGE_CASE_TEXTS])
def test_handles_empty_input_and_texts_shorter_than_window(spark, texts):
    assert_matches_brute_force(spark, texts, SubstringDedupConfig())
