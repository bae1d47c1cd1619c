"""Tests for HyperMinHash estimates, and for near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from pumpjack.llm import near_dedup
from pumpjack.llm.hyperminhash import (
    band_keys,
    choose_band_width,
    estimate_jaccard,
    expected_collisions,
    compute_registers,
)
from pumpjack.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from pumpjack.llm.queries import near_duplicates, read_corpus_table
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


def brute_force_near_dedup(texts, threshold_percent):
    tokenized = [words_of(text, lower=True) for text in texts]
    shingles = [
        set(ngrams(words, min(len(words), 5))) if words else set()
        for words in tokenized
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            low, high = sorted([groups[a], groups[b]])
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def build_sketch_pairs(size, n_shared, n_pairs):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (n_pairs, 2 * size - n_shared), np.uint64
    )
    return [
        compute_registers(part.ravel(), np.arange(n_pairs + 1) * size)
        for part in (hashes[:, :size], hashes[:, -size:])
    ]


def test_register_stores_leading_zeros_and_mantissa():
    min_hash = 0b00000011_0001_1010000001_1 << 41
    [registers] = compute_registers(
        np.uint64([min_hash, min_hash + (1 << 54)]), np.array([0, 2])
    )
    assert (np.flatnonzero(registers).tolist(), registers[3]) == (
        [3],
        4 << 10 | 0b1010000001,
    )


@pytest.mark.parametrize("size", [9, 180, 9000])
def test_estimates_are_unbiased_and_lsh_bands_match_pairs_at_threshold(size):
    first, second = build_sketch_pairs(size, size * 8 // 9, 500)
    assert estimate_jaccard(first, second, size, size)[0].mean() == pytest.approx(
        0.8, abs=0.005
    )
    width = choose_band_width(0.8, 1e-5)
    assert (band_keys(first, width) == band_keys(second, width)).any(axis=1).all()
    assert not (band_keys(first, width) == band_keys(second[::-1], width)).any()


def test_random_collision_count_matches_expected_value():
    first, second = build_sketch_pairs(1500, 0, 4000)
    assert ((first == second) & (first > 0)).sum() == pytest.approx(
        4000 * expected_collisions(1500, 1500), rel=0.25
    )


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(85), SimilarityConfig(80, tile_shingles=2000)]
)
def test_groups_match_brute_force_near_threshold(spark, likeness):
    rng = random.Random(likeness.percent)

    def replace_random_words(text, n_edits):
        words = text.split()
        for pos in rng.sample(range(len(words)), n_edits):
            words[pos] = generate_random_text(rng, 1)
        return " ".join(words)

    base = generate_random_text(rng, 120)
    passage = generate_random_text(rng, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        "SAME\ttext",
        "É",
        "é",
        *(f"{passage} {generate_random_text(rng, 5 + i)}" for i in range(25)),
    ]
    for n_edits in [0, 1, 2, 3] * 20:
        texts += [
            variant := replace_random_words(base, n_edits),
            replace_random_words(variant, 1),
        ]
    for _ in range(30):
        texts.append(replace_random_words(texts[-1], 1))
    boundary_words = generate_random_text(rng, 104).split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[: 4 + likeness.percent]),
        " ".join(boundary_words[101 - likeness.percent :]),
    ]
    rng.shuffle(texts)
    assert to_sorted_tuples(
        find_near_duplicate_groups(documents(spark, texts), likeness)
    ) == brute_force_near_dedup(texts, likeness.percent)


def test_sample_groups_match_brute_force(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    texts = [
        row["text"]
        for row in collect_sorted_by_id(read_corpus_table(spark, source_dir))
    ]
    assert to_sorted_tuples(
        near_duplicates(spark, source_dir)
    ) == brute_force_near_dedup(texts, 85)


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(spark):
    prefix = generate_random_text(random.Random(1), 100_000)
    suffix = generate_random_text(random.Random(2), 100_000)
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (None, "b"),
        (2, None),
        (3, None),
        (4, prefix + suffix),
        (5, f"x {prefix}{suffix}"),
        (6, prefix),
    ]
    docs = with_conflicting_columns(frame(spark, "doc_id long, text string", *rows))
    assert to_sorted_tuples(
        find_near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    ) == [
        (1, 1, True),
        (1, 1, True),
        (2, 2, True),
        (3, 3, True),
        (4, 4, True),
        (5, 4, False),
        (6, 6, True),
        (None, 1, False),
        (None, None, False),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert (deduplicated_df.columns, to_sorted_tuples(deduplicated_df, "doc_id")) == (
        docs.columns,
        [(1,), (2,), (3,), (4,), (6,), (None,)],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_pairs_below_threshold_are_pruned_without_comparing_shingles(
    spark, monkeypatch
):
    def fail_if_called(config, tile):
        raise AssertionError(f"{len(tile)} shingle sets were sent to a tile")

    rng = random.Random(6)
    template = generate_random_text(rng, 300)
    monkeypatch.setattr(near_dedup, "_search_tile", fail_if_called)
    docs = documents(
        spark, [f"{template} {generate_random_text(rng, 40)}" for _ in range(400)]
    )
    assert (
        find_near_duplicate_groups(docs, SimilarityConfig(85)).where("kept").count()
        == 400
    )
