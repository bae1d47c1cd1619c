"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has its own naive Bayes classifier over hashed byte n-grams that
separates the languages with that bit set from the rest. Decoding is loss-weighted (Escalera, Pujol and
Radeva, 2010): a text is assigned the codeword with the lowest exponential loss, with each classifier weighted by
its training accuracy on that language. A few misclassified bits therefore do not change the prediction.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, log, posexplode

from pumpjack.llm.buffers import (
    chunk_slices,
    list_array,
    lengths_to_offsets,
    row_sums,
    text_bytes,
)
from pumpjack.llm.frames import broadcast_if_small, map_texts, sanitize_text
from pumpjack.operators.joins import lookup
from pumpjack.storage.scratch import Scratch

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)
FEATURE_BITS = 16
# A prime close to 2**32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(2654435761)
# Minimum Hamming distance between any two codewords.
MIN_CODEWORD_DISTANCE = 10
# A task flushes its partial counts whenever it has accumulated this many languages.
MAX_LANGUAGES_IN_MEMORY = 64
# The fraction of each class's n-gram distribution that is spread uniformly over all features.
SMOOTHING = 0.01
# A typical text has at least this margin. Margins are shrunk as if each text had this many extra neutral bytes.
TYPICAL_MARGIN, NEUTRAL_BYTES = 2.0, 10


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their +1/-1 codewords, the per-bit classifiers, and the per-language classifier weights (`trust`)."""

    languages: list[str]
    codewords: np.ndarray
    classifiers: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest codeword's index for each row of margins, and a score of 1 - best loss / runner-up loss."""
        losses = np.exp(-margins) @ (self.trust * (self.codewords > 0)).T
        losses += np.exp(margins) @ (self.trust * (self.codewords < 0)).T
        if len(self.languages) == 1:
            return np.zeros(len(margins), np.intp), np.ones(len(margins))
        lowest_losses = np.partition(losses, 1, axis=1)
        return losses.argmin(axis=1), 1 - lowest_losses[:, 0] / lowest_losses[:, 1]


def codewords(n_languages: int) -> np.ndarray:
    """Generate one +1/-1 codeword per language, at least MIN_CODEWORD_DISTANCE bits apart, by rejection sampling.

    The code is just long enough that each draw is accepted with probability at least 1/2 (the Gilbert-Varshamov
    argument), so its length is logarithmic in the number of languages. Bits that are equal for all languages are dropped.
    """

    def is_long_enough(length: int) -> bool:
        return (
            2
            * n_languages
            * sum(
                math.comb(length, distance) for distance in range(MIN_CODEWORD_DISTANCE)
            )
            <= 2**length
        )

    rng = np.random.RandomState(0)
    codebook = np.zeros(
        (min(n_languages, 1), next(filter(is_long_enough, count()))), bool
    )
    while len(codebook) < n_languages:
        candidate = rng.random_sample(codebook.shape[1]) < 0.5
        if (codebook != candidate).sum(axis=1).min() >= MIN_CODEWORD_DISTANCE:
            codebook = np.vstack([codebook, candidate])
    return np.where(codebook[:, codebook.any(axis=0)], 1, -1)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model in two scans on the rows that have a non-null `lang` and at least one letter in `text`.

    Any number of languages is supported. Their profiles stay distributed, and only the classifiers and a few statistics
    per language are collected to the driver. Duplicate rows are all counted, and languages are weighted equally
    regardless of row count. If no rows qualify, the model has no languages.
    """
    labelled_df = docs.select(col("lang").cast("string"), sanitize_text())
    labelled_df = labelled_df.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    with Scratch(docs.sparkSession) as scratch:
        partial_counts = labelled_df.mapInArrow(
            _count_features, "lang string, feature long, n long"
        )
        feature_counts = scratch.keep(
            partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        )
        totals = dict(sorted(feature_counts.groupBy("lang").sum("n").collect()))
        languages = list(totals)
        if len(languages) < 2:
            empty_codebook = np.zeros((len(languages), 0))
            return LanguageModel(
                languages,
                empty_codebook,
                np.zeros((0, 1 << FEATURE_BITS)),
                empty_codebook,
            )
        # Deduplicate identical bit columns: they share one classifier, weighted by their multiplicity.
        codebook, multiplicity = np.unique(
            codewords(len(languages)), axis=1, return_counts=True
        )
        language_table = pa.table(
            {
                "lang": languages,
                "total": list(totals.values()),
                "bits": (codebook > 0).tolist(),
            }
        )
        profiles_df = lookup(
            feature_counts,
            broadcast_if_small(docs.sparkSession.createDataFrame(language_table)),
            "lang",
        )
        classifiers = _fit_bit_classifiers(
            profiles_df.withColumn("share", col("n") / col("total")),
            codebook > 0,
            scratch,
        )
    bit_weights = multiplicity * _count_correct_votes(
        labelled_df, languages, codebook, classifiers
    )
    return LanguageModel(
        languages,
        codebook,
        classifiers,
        bit_weights / bit_weights.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Predict each document's language from its full text alone: doc_id, lang_pred, score (0 to 1), ambiguous.

    A text is ambiguous if its score is below `min_score`; at 0.5, this means the runner-up has less than twice the
    loss of the best language. Ties go to the language that sorts first, with score 0. A text that is null or has
    no letters gets `und` with score 0, as do all texts if the model has no languages. Null ids and duplicate rows
    pass through, and other columns are ignored. Empty input returns no rows.
    """
    texts = docs.select("doc_id", sanitize_text())
    predictions_df = map_texts(
        texts, lambda: partial(_predict, model), "lang_pred string, score double"
    )
    return predictions_df.withColumn("ambiguous", col("score") < min_score)


def _extract_features(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashed feature at each byte of the lowercased letters for each n-gram size, and the text offsets."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    data = np.insert(data, offsets[:-1], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    # Collapse non-letters into a single space before each run of letters.
    keep_mask = is_letter | np.append(is_letter[1:], False)
    data = np.maximum(data * is_letter, ord(" "))[keep_mask]
    offsets = lengths_to_offsets(row_sums(keep_mask, offsets))

    padded = np.append(data, np.zeros(4, np.uint8))
    windows = np.ndarray(len(data), "<u4", padded, strides=(1,)).copy()
    for remaining in range(1, 4):
        windows[(offsets[1:] - remaining)[np.diff(offsets) >= remaining]] &= (
            1 << 8 * remaining
        ) - 1
    masks = [np.uint32((1 << 8 * size) - 1) for size in NGRAM_BYTES]
    return [
        ((windows & mask) * HASH_MULTIPLIER >> 32 - FEATURE_BITS).astype(np.intp)
        for mask in masks
    ], offsets


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(1 << FEATURE_BITS, np.int64)
    )

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "feature": seen,
                    "n": counts[seen],
                }
            )

    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_slices(pc.binary_length(texts).to_numpy()):
                for features in _extract_features(texts[chunk])[0]:
                    totals[language.as_py()] += np.bincount(
                        features, minlength=1 << FEATURE_BITS
                    )
            if len(totals) >= MAX_LANGUAGES_IN_MEMORY:
                yield from flush_counts()
    yield from flush_counts()


def _fit_bit_classifiers(
    profiles_df: DataFrame, is_set: np.ndarray, scratch: Scratch
) -> np.ndarray:
    """Fit one classifier per bit: each feature's log odds between the mean language profiles of the two classes."""
    bits = range(is_set.shape[1])
    smoothing_term = SMOOTHING / (1 << FEATURE_BITS)

    def log_mean(bit: int, label: bool) -> Column:
        share_sum = expr(f"sum(if(bits[{bit}] = {label}, share, 0))")
        return log(share_sum / int((is_set[:, bit] == label).sum()) + smoothing_term)

    log_odds = [
        (log_mean(bit, True) - log_mean(bit, False)).alias(f"odds_{bit}")
        for bit in bits
    ]
    log_odds = scratch.keep(profiles_df.groupBy("feature").agg(*log_odds))
    means = array(*(expr(f"sum(share * odds_{bit})") for bit in bits))
    language_means = (
        lookup(profiles_df, broadcast_if_small(log_odds), "feature")
        .groupBy("lang")
        .agg(means)
    )
    language_means, odds_table = (
        np.array([values for _, values in sorted(language_means.collect())]),
        log_odds.toArrow(),
    )

    classifiers = np.zeros((len(bits), 1 << FEATURE_BITS))
    for bit in bits:
        weights = _center_log_odds(
            odds_table[f"odds_{bit}"].to_numpy(), language_means[:, bit], is_set[:, bit]
        )
        classifiers[bit, odds_table["feature"].to_numpy()] = weights
    return classifiers


def _center_log_odds(
    log_odds: np.ndarray, language_means: np.ndarray, is_set: np.ndarray
) -> np.ndarray:
    """Shift and scale log odds so that the closest languages of the two classes are equidistant from 0."""
    min_positive = language_means[is_set].min()
    max_negative = language_means[~is_set].max()
    # Overlapping classes are scaled by the distance between their means, which keeps their classifier's margins small.
    gap = max(
        min_positive - max_negative,
        (language_means[is_set].mean() - language_means[~is_set].mean()) / 2,
        np.finfo(float).eps,
    )
    return (log_odds - (min_positive + max_negative) / 2) * (2 * TYPICAL_MARGIN / gap)


def _compute_margins(classifiers: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each classifier's mean feature weight per text, clipped so that one wrong bit cannot outweigh the rest."""
    features_by_size, offsets = _extract_features(texts)
    margins = np.zeros((len(texts), len(classifiers)))
    for bit, weights in enumerate(classifiers):
        for features in features_by_size:
            margins[:, bit] += row_sums(weights.take(features), offsets, np.float64)
    margins /= len(features_by_size) * (np.diff(offsets)[:, None] + NEUTRAL_BYTES)
    return margins.clip(-TYPICAL_MARGIN, TYPICAL_MARGIN)


def _count_correct_votes(
    labelled_df: DataFrame,
    languages: list[str],
    codebook: np.ndarray,
    classifiers: np.ndarray,
) -> np.ndarray:
    """Count each classifier's correct predictions per language, with add-one smoothing."""

    def compute_votes(texts: pa.Array) -> list[pa.Array]:
        signs = np.sign(_compute_margins(classifiers, texts)).astype(np.int8)
        return [list_array(signs.ravel(), np.arange(len(texts) + 1) * len(classifiers))]

    votes_df = map_texts(labelled_df, lambda: compute_votes, "votes array<byte>")
    vote_counts = (
        votes_df.select("lang", posexplode("votes").alias("bit", "vote"))
        .groupBy("lang", "bit", "vote")
        .count()
    )
    correct_counts = np.ones(codebook.shape)
    language_index = {language: i for i, language in enumerate(languages)}
    for language, bit, vote, n_texts in vote_counts.collect():
        correct_counts[language_index[language], bit] += n_texts * (
            vote == codebook[language_index[language], bit]
        )
    return correct_counts


def _predict(model: LanguageModel, texts: pa.Array) -> list:
    if not model.languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
    language_indices, scores = model.decode(_compute_margins(model.classifiers, texts))
    has_letter = pc.match_substring_regex(texts, r"\p{L}")
    labels = pc.if_else(
        has_letter, pa.array(model.languages).take(language_indices), UNDETERMINED
    )
    return [labels, np.where(has_letter, scores.round(9), 0.0)]
