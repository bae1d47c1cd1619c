"""Query entry points. Each applies one corpus operator to the tables in a source directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from pumpjack.llm import (
    backoff,
    language,
    line_dedup,
    mixing,
    near_dedup,
    pieces,
    quality,
    secret_scan,
)
from pumpjack.llm.substring_dedup import remove_repeated_spans


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `conversations` table."""
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def piece_encodings(
    spark: SparkSession, source_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations, with a round-trip check of the best one."""
    return pieces.encode(read_corpus_table(spark, source_dir), model_path)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resample the corpus to a more balanced source mix of the same size, with at most four epochs per source."""
    return mixing.mix_sources(read_corpus_table(spark, source_dir))


def backoff_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model trained on all other documents."""
    return backoff.score_documents(read_corpus_table(spark, source_dir))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language's calibrated cutoffs."""
    evaluated = quality.evaluate_quality(
        read_corpus_table(spark, source_dir),
        read_corpus_table(spark, source_dir, "labels"),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    broken_rules = array_join("broken_rules", ",").alias("broken_rules")
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        broken_rules,
        "rung",
        "risk_bound",
        "pooled",
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    deduplicated = line_dedup.remove_repeated_lines(
        read_corpus_table(spark, source_dir)
    )
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on five-word shingles."""
    return near_dedup.find_near_duplicate_groups(
        read_corpus_table(spark, source_dir), near_dedup.SimilarityConfig(percent=85)
    )


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with a quarter of the documents held out."""
    docs = read_corpus_table(spark, source_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def secret_spans(
    spark: SparkSession, source_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, counts by kind, and a digest of the pattern-matched spans."""
    scanned = secret_scan.find_secrets(
        read_corpus_table(spark, source_dir), vocabulary_path
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *map(count_secrets, secret_scan.SECRET_PATTERNS),
        sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM),
    )


def deduplicated_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated spans of 35 or more words, returning each document's word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, source_dir).select("doc_id", "text")
    )
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )
