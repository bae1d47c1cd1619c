"""FracMinHash sketches (Irber et al., 2022), implemented with built-in Spark functions only.

A sketch contains every shingle hash in the lowest 1/scale of the hash range. All texts use the same threshold,
so sketch size grows with text length, sketches can be merged to get the sketch of a union, and texts of very
different lengths can be compared. Sketches are only comparable if they were built with the same parameters.

A short text may have no hashes below the threshold. Its empty sketch says nothing about similarity, and only
`words_hash` distinguishes it from other texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat,
    explode_outer,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pumpjack.llm.frames import WORD_PATTERN, sanitize_text

SCALE = 4
SHINGLE_WORDS = 3
MAX_HASH = 2**63 - 1


def sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct hashes of the text's lowercased word shingles that fall within the threshold.

    A text shorter than `shingle_words` words is a single shingle. A text that is null or has no words has no shingles.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64(F.slice(words, start, shingle_words)).bitwiseAND(
                MAX_HASH
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    return downsample_sketch(_evaluate_once(_split_words(text), hash_shingles), scale)


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Build a sketch from an array of hashes. Downsampling a finer sketch is equivalent to sketching at `scale`."""
    return sort_array(
        array_distinct(F.filter(hashes, lambda value: value <= _hash_threshold(scale)))
    )


def merged(left: Column, right: Column, scale: int = SCALE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return downsample_sketch(concat(left, right), scale)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query's shingles found in the reference. Returns null for an empty query sketch."""
    return _evaluate_once(
        query,
        lambda hashes: try_divide(
            size(array_intersect(hashes, reference)), size(hashes)
        ),
    )


def words_hash(text: Column) -> Column:
    """Hash the text's full sequence of lowercased words, for exact matching of texts of any length."""
    return xxhash64(_split_words(text))


def serialize_sketch(
    hashes: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Serialize a sketch as `scale:shingle_words:` followed by its comma-separated hexadecimal hashes."""
    hex_hashes = lower(array_join(transform(hashes, lambda value: F.hex(value)), ","))
    return concat(lit(f"{scale}:{shingle_words}:"), hex_hashes)


def with_sketch(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add `sketch` and `words_hash` columns for each row's text, without a shuffle. Equal texts have equal sketches.

    A null or empty text has an empty sketch, and long texts are not truncated. Null ids, duplicate rows and other
    columns are preserved, but existing columns with those two names are overwritten. Empty input returns no rows.
    """
    text = sanitize_text()
    return docs.withColumns(
        {"sketch": sketch(text, scale, shingle_words), "words_hash": words_hash(text)}
    )


def merge_sketches_by_group(
    sketches_df: DataFrame, keys: Sequence[str], scale: int = SCALE
) -> DataFrame:
    """Return each group's distinct hashes within the threshold as (keys, hash) rows.

    The result is exploded because a large group's sketch would not fit in an array. Null keys form their own group.
    """
    hashes_df = sketches_df.select(*keys, explode_outer("sketch").alias("hash"))
    return hashes_df.where(col("hash") <= _hash_threshold(scale)).distinct()


def _split_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _hash_threshold(scale: int) -> int:
    if scale < 1:
        raise ValueError("scale must be at least 1")
    return MAX_HASH // scale


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once no matter how often `func` references it."""
    return transform(array(value), func)[0]
