"""Tests for language identification on synthetic languages and held-out sample documents."""

import math
import random
import zlib
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from pumpjack.llm.language import (
    MIN_CODEWORD_DISTANCE,
    codewords,
    fit_language_model,
    identify_languages,
)
from pumpjack.llm.queries import languages, read_corpus_table
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import frame, to_sorted_tuples

SCHEMA = "text string, lang string"
ALPHABETS = {
    f"l{i}": "".join(random.Random(i).sample("abcdefghijklmnopqrstuvwxyzéñßжя漢", 12))
    for i in range(9)
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_random_text(rng, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(40)
    ]
    return fit_language_model(
        with_conflicting_columns(
            frame(spark, SCHEMA, *rows, (None, "l0"), ("123", "digits"), ("abc", None))
        )
    )


def predict_languages(spark, model, texts):
    return [
        (row["lang_pred"], row["ambiguous"])
        for row in collect_sorted_by_id(
            identify_languages(documents(spark, texts), model)
        )
    ]


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 9, 100, 700])
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(n_languages):
    codebook = codewords(n_languages)
    assert (
        min((first != second).sum() for first, second in combinations(codebook, 2))
        >= MIN_CODEWORD_DISTANCE
    )
    assert (abs(codebook.sum(axis=0)) < n_languages).all() and codebook.shape[1] < 50


def test_model_supports_300_languages(spark):
    rng = random.Random(1)
    vocabularies = {f"l{n}": generate_random_text(rng, 25).split() for n in range(300)}

    def generate_texts():
        return [" ".join(rng.choices(words, k=150)) for words in vocabularies.values()]

    model = fit_language_model(
        frame(spark, SCHEMA, *zip(generate_texts(), vocabularies)).coalesce(1)
    )
    assert [
        lang for lang, _ in predict_languages(spark, model, generate_texts())
    ] == list(vocabularies)


def test_decode_selects_codeword_with_lowest_weighted_loss(model):
    margins = np.random.default_rng(0).uniform(-2, 2, (200, len(model.classifiers)))
    for sample_margins, predicted_index, score in zip(margins, *model.decode(margins)):
        losses = [
            sum(
                weight * math.exp(-bit * margin)
                for weight, bit, margin in zip(weights, codeword, sample_margins)
            )
            for weights, codeword in zip(model.trust, model.codewords)
        ]
        best_loss, second_best_loss, *_ = sorted(losses)
        assert (predicted_index, score) == (
            losses.index(best_loss),
            pytest.approx(1 - best_loss / second_best_loss),
        )


def test_identifies_unseen_texts_despite_two_inverted_classifiers(spark, model):
    texts = [
        generate_random_text(random.Random(9), 60, alphabet)
        for alphabet in ALPHABETS.values()
    ]
    assert predict_languages(spark, model, texts) == [
        (lang, False) for lang in ALPHABETS
    ]
    classifiers = model.classifiers.copy()
    classifiers[:2] *= -1
    assert [
        lang
        for lang, _ in predict_languages(
            spark, replace(model, classifiers=classifiers), texts
        )
    ] == list(ALPHABETS)


def test_handles_mixed_language_non_alphabetic_and_long_texts(spark, model):
    def generate_text(lang, n_words):
        return (
            generate_random_text(random.Random(n_words), n_words, ALPHABETS[lang]) + " "
        )

    texts = [
        generate_text("l1", 500) + generate_text("l2", 500),
        generate_text("l1", 5000) + generate_text("l2", 200_000),
        None,
        "",
        "12 🙂 !",
    ]
    (mixed_text_lang, is_ambiguous), *other_predictions = predict_languages(
        spark, model, texts
    )
    assert mixed_text_lang in ("l1", "l2") and is_ambiguous
    assert other_predictions == [
        ("l2", False),
        ("und", True),
        ("und", True),
        ("und", True),
    ]


@pytest.mark.parametrize(
    "training, expected",
    [
        ([], ("und", 0)),
        ([("abc", "x")], ("x", 1)),
        ([("abc", "y"), ("abc", "x")], ("x", 0)),
    ],
)
def test_handles_empty_single_language_and_tied_training_data(
    spark, training, expected
):
    model = fit_language_model(frame(spark, SCHEMA, *training))
    docs = frame(
        spark, "doc_id long, text string", (None, "abc"), (1, "abc"), (1, "abc")
    )
    assert (
        to_sorted_tuples(identify_languages(docs, model), "lang_pred", "score")
        == [expected] * 3
    )
    assert predict_languages(spark, model, []) == []


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    rows = collect_sorted_by_id(
        languages(spark, source_dir).join(
            read_corpus_table(spark, source_dir), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert sum(is_correct) >= 0.98 * len(is_correct)
