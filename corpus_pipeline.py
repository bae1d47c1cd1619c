"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the source directory. All but the last preserve the
input columns. Null, empty, long and duplicate rows are handled as documented by each stage's operator, and
empty input produces empty output. Stages that run Python cap the session's Arrow batch size unless a limit is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from pumpjack.llm import line_dedup, mixing, near_dedup, pieces, quality
from pumpjack.llm.frames import WORD_PATTERN, limit_arrow_batch_size
from pumpjack.llm.queries import read_corpus_table
from pumpjack.storage.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    limit_arrow_batch_size(spark)
    return quality.drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences and recompute `n_chars`.

    A document that falls below the quality rules' minimum word count as a result is dropped, since it is only the
    remnant of a duplicate. So is one that loses all its words. Null and empty texts are kept, and duplicate rows
    are treated identically.
    """
    has_min_words = col("text").rlike(
        rf"^(?:\s*+{WORD_PATTERN}+){{{quality.MIN_WORDS}}}"
    )
    input_cols = ["doc_id", "text", "n_chars"]
    deduped_df = line_dedup.remove_repeated_lines(
        _alias_passthrough_columns(docs, *input_cols).withColumn(
            "was_long", has_min_words
        )
    )
    has_enough_words = when(col("was_long"), has_min_words).otherwise(
        col("text").rlike(WORD_PATTERN)
    )
    filtered_df = deduped_df.where((col("n_removed_lines") == 0) | has_enough_words)
    return _restore_column_names(
        filtered_df.withColumn("n_chars", length("text").cast("long")),
        docs,
        *input_cols,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster that shares 80 percent of its five-word shingles.

    The lowest id is kept, and duplicate rows collapse to one. Null and empty texts never match, so all are kept.
    """
    limit_arrow_batch_size(spark)
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row each time a document is sampled.

    Null is treated as its own source. Null and empty texts count as zero tokens, and duplicate rows count as
    separate documents.
    """
    input_cols = ["doc_id", "text", "source"]
    return _restore_column_names(
        mixing.mix_sources(_alias_passthrough_columns(docs, *input_cols)),
        docs,
        *input_cols,
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and verify that its ids decode back to its text. Null or empty text produces no ids."""
    limit_arrow_batch_size(spark)
    return pieces.encode(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir)
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs


def _safe_column_names(docs: DataFrame, *input_cols: str) -> list[str]:
    return [
        name if name in input_cols else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _alias_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Alias the columns an operator does not use so that its output columns cannot overwrite them."""
    return docs.toDF(*_safe_column_names(docs, *input_cols))


def _restore_column_names(
    result_df: DataFrame, docs: DataFrame, *input_cols: str
) -> DataFrame:
    return result_df.select(*_safe_column_names(docs, *input_cols)).toDF(*docs.columns)
