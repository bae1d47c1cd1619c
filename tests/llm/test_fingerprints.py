"""Tests for scaled sketches against the exact shingle sets they approximate."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from pumpjack.llm.fingerprints import (
    SCALE,
    serialize_sketch,
    containment,
    merge_sketches_by_group,
    merged,
    downsample_sketch,
    sketch,
    with_sketch,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    uses_python_udf,
    ngrams,
    words_of,
)
from tests.support import frame, to_sorted_tuples


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c a",
        *(
            generate_random_text(random.Random(0), n)
            for n in (17, 18, 19, 60, 130, 100_000)
        ),
    ]
    sketches_df = with_sketch(documents(spark, texts)).withColumn(
        "all", sketch(col("text"), scale=1)
    )
    sketches_df = sketches_df.withColumn(
        "thinned", downsample_sketch(col("all"), SCALE)
    )
    assert not uses_python_udf(sketches_df)
    for text, row in zip(texts, collect_sorted_by_id(sketches_df), strict=True):
        words = words_of(text, lower=True)
        assert len(row["all"]) == (
            len(set(ngrams(words, min(len(words), 3)))) if words else 0
        )
        assert (
            row["sketch"]
            == row["thinned"]
            == [value for value in row["all"] if value < 2**63 / SCALE]
        )


def test_words_hash_distinguishes_short_texts(spark):
    rng = random.Random(3)
    texts = [
        generate_random_text(rng, n_words)
        for n_words in range(1, 14)
        for _ in range(10)
    ]
    rows = collect_sorted_by_id(
        with_sketch(
            documents(spark, [*texts, *(f" {text.upper()}\n" for text in texts)])
        )
    )
    hashes = [row["words_hash"] for row in rows]
    assert (
        len(set(hashes)) == len(texts) and hashes[: len(texts)] == hashes[len(texts) :]
    )


def test_containment_of_short_quote_is_one_or_null(spark):
    words = generate_random_text(random.Random(4), 3000).split()
    quotes_df = frame(
        spark,
        "quote string",
        *((" ".join(words[i : i + 10]),) for i in range(0, 3000, 10)),
    )
    score_counts = Counter(
        to_sorted_tuples(
            quotes_df.select(
                containment(sketch(col("quote")), sketch(lit(" ".join(words))))
            )
        )
    )
    assert score_counts.keys() == {(1.0,), (None,)}
    assert score_counts[(None,)] / 300 == pytest.approx((1 - 1 / SCALE) ** 8, abs=0.05)


@pytest.mark.parametrize("n_words", [8, 30, 150])
def test_merges_sketches_of_short_texts(spark, n_words):
    words = generate_random_text(random.Random(5), n_words).split()
    first_sketch, second_sketch, full_sketch = (
        sketch(lit(" ".join(part))) for part in (words[:6], words[4:], words)
    )
    assert (
        spark.range(1)
        .select(merged(first_sketch, second_sketch) == full_sketch)
        .first()[0]
    )


def test_containment_handles_texts_of_very_different_lengths(spark):
    rng = random.Random(1)
    excerpt = generate_random_text(rng, 1000)
    unrelated = generate_random_text(rng, 1000)
    long_text = f"{generate_random_text(rng, 50_000)} {excerpt} {generate_random_text(rng, 50_000)}"
    pairs = [
        (excerpt.upper(), long_text),
        (f"{excerpt} {unrelated}", long_text),
        (unrelated, long_text),
        (long_text, excerpt),
        (None, ""),
        ("", long_text),
    ]
    pairs_df = frame(
        spark,
        "doc_id int, part string, whole string",
        *((i, *pair) for i, pair in enumerate(pairs)),
    )
    scores = to_sorted_tuples(
        pairs_df.select(
            "doc_id", containment(sketch(col("part")), sketch(col("whole")))
        )
    )
    approx_half = pytest.approx(0.5, abs=0.1)
    approx_one_percent = pytest.approx(0.01, abs=0.003)
    assert [score for _, score in scores] == [
        1,
        approx_half,
        0,
        approx_one_percent,
        None,
        None,
    ]


def test_merged_sketches_match_sketch_of_full_text(spark):
    words = generate_random_text(random.Random(2), 400).split()
    first_half, second_half, full_text = (
        " ".join(part) for part in (words[:202], words[200:], words)
    )
    sketches = [sketch(lit(text)) for text in (first_half, second_half, full_text)]
    actual, expected = (
        spark.range(1)
        .select(serialize_sketch(merged(*sketches[:2])), serialize_sketch(sketches[2]))
        .first()
    )
    assert actual == expected

    docs = frame(
        spark,
        "source string, text string",
        (None, first_half),
        (None, second_half),
        (None, second_half),
        ("other", None),
    )
    expected_hashes = [
        (None, int(value, 16))
        for value in expected.removeprefix(f"{SCALE}:3:").split(",")
    ]
    assert (
        to_sorted_tuples(merge_sketches_by_group(with_sketch(docs), ["source"]))
        == expected_hashes
    )
    assert with_sketch(documents(spark, [])).collect() == []
