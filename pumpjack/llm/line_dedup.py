"""Deduplicate repeated runs of lines using only DataFrame operations.

Lines are hashed to 64-bit ids. A repeat cannot span a unique line, so the suffix array is built only over
contiguous sequences of recurring lines. All occurrences of a run of n lines then form one LCP interval, in which
adjacent suffixes share a prefix of at least n lines. The earliest occurrence in each interval is kept, and the
others are merged into maximal runs and removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pumpjack.llm.frames import (
    WORD_PATTERN,
    range_bucket,
    window_prefix_sum,
    with_prefix_sum,
)
from pumpjack.llm.suffix_array import with_suffix_array
from pumpjack.operators.joins import keep_matching, lookup
from pumpjack.storage.scratch import Scratch

DOCUMENT_KEY = ["doc_id", "digest"]
ADDED_COLUMNS = ["removed_runs", "n_removed_lines", "longest_repeat"]


def remove_repeated_lines(docs: DataFrame, min_blank_chars: int = 50) -> DataFrame:
    """Remove duplicate lines from `text` and append removed_runs, n_removed_lines and longest_repeat to every row.

    A line is removed if it belongs to a run of whole lines, of any length, that contains a word and also starts at
    an earlier position, either in the same document or in one with a lower id. A line containing a word is
    therefore kept only at its first occurrence. A repeated run of only ASCII whitespace is removed if it has at
    least `min_blank_chars` characters, counting one per line ending, which preserves ordinary paragraph breaks.
    `removed_runs` lists the maximal (start, end) ranges of removed line numbers, zero-based and end-exclusive.
    `longest_repeat` is the length in lines of the document's longest run that also occurs at any other position.

    Null text stays null, and text with all its lines removed becomes empty. Long texts are not truncated. Null ids
    sort last, and ties on id are broken by a hash of the text. Rows with the same id and text count as one document
    and get the same result. Other columns pass through unchanged, unless an added column of the same name
    replaces them. Empty input returns no rows.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("digest")
    )
    with Scratch(docs.sparkSession) as scratch:
        symbols = scratch.keep(
            _find_repeat_candidates(
                scratch.keep(_lines(keyed_docs, min_blank_chars)), min_blank_chars
            )
        )
        suffixes = with_suffix_array(symbols, scratch)
        runs = _merge_runs(_find_duplicate_runs(suffixes, scratch))
        repeats_by_doc = Scratch(docs.sparkSession).keep(
            lookup(
                _find_longest_repeats(suffixes), runs, DOCUMENT_KEY, nulls_match=True
            )
        )

    joined = lookup(keyed_docs, repeats_by_doc, DOCUMENT_KEY, nulls_match=True)
    deduped_text = when(col("runs").isNull(), col("row.text")).otherwise(
        _remove_line_runs(col("row.text"), col("runs"))
    )
    removed_runs = coalesce("runs", array())
    return joined.select(
        col("row")
        .withField("text", deduped_text)
        .dropFields(*ADDED_COLUMNS)
        .alias("row"),
        removed_runs.alias("removed_runs"),
        aggregate(
            removed_runs,
            lit(0).cast("long"),
            lambda acc, run: acc + run["end"] - run["start"],
        ).alias(ADDED_COLUMNS[1]),
        coalesce("longest_repeat", lit(0)).alias("longest_repeat"),
    ).select("row.*", *ADDED_COLUMNS)


def _lines(keyed_docs: DataFrame, min_size: int) -> DataFrame:
    """Explode documents into hashed lines. Line ids are odd, reserving even values for end-of-sequence sentinels.

    `size` includes the line ending. A line containing a word gets an extra `min_size`, so it meets the threshold alone.
    """

    def encode_line(line: Column) -> Column:
        size = length(line) + 1 + when(line.rlike(WORD_PATTERN), min_size).otherwise(0)
        return struct(xxhash64(line).bitwiseOR(1).alias("symbol"), size.alias("size"))

    encoded_docs = keyed_docs.select(
        *DOCUMENT_KEY, transform(split("row.text", "\n"), encode_line).alias("lines")
    )
    lines = encoded_docs.dropDuplicates(DOCUMENT_KEY).select(
        *DOCUMENT_KEY, posexplode("lines").alias("line", "content")
    )
    return lines.select(*DOCUMENT_KEY, "line", "content.*")


def _find_repeat_candidates(lines: DataFrame, min_size: int) -> DataFrame:
    """Build the suffix array input, with the range of run lengths (`fewest` to `most`) to check from each line.

    A long repeat is covered by its shorter sub-runs, so it is enough to check the runs that would fall below
    `min_size` without their first line or without their last. On average there are at most two per line.
    """
    recurring_symbols = lines.groupBy("symbol", "size").count().where("count > 1")
    sequence_id = col("line") - row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    )
    recurring_lines = keep_matching(
        lines, recurring_symbols, ["symbol", "size"]
    ).withColumn("stretch", sequence_id)
    recurring_lines = recurring_lines.withColumn(
        "offset", window_prefix_sum("size", [*DOCUMENT_KEY, "stretch"], ["line"])
    )

    sequence_window = Window.partitionBy(*DOCUMENT_KEY, "stretch").orderBy("offset")
    lookahead_window = sequence_window.rangeBetween(0, max(min_size, 1) - 1)
    with_lengths = recurring_lines.withColumns(
        {
            "fewest": count("*").over(lookahead_window),
            "enough": F.sum("size").over(lookahead_window) >= min_size,
        }
    )
    next_min_length = lead(col("fewest") + (~col("enough")).cast("int")).over(
        sequence_window
    )
    numbered = with_lengths.withColumns(
        {"next_fewest": next_min_length, "place": row_number().over(sequence_window)}
    )

    with_sentinels = numbered.withColumn(
        "closes", explode(sequence(lit(0), col("next_fewest").isNull().cast("int")))
    )
    sorted_lines = with_sentinels.sortWithinPartitions(*DOCUMENT_KEY, "line", "closes")
    return sorted_lines.withColumn("at", monotonically_increasing_id()).selectExpr(
        *DOCUMENT_KEY,
        "line",
        "at",
        "at - place - closes as sequence",
        "if(closes = 1, 2 * at, symbol) as symbol",
        "if(closes = 0 and enough, fewest, null) as fewest",
        "greatest(fewest, next_fewest) as most",
    )


def _find_duplicate_runs(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the start (`line`) and length (`depth`) of each run that is not the earliest in its LCP interval."""
    runs = suffixes.withColumn("depth", explode(sequence("fewest", "most")))
    runs = runs.selectExpr(
        *DOCUMENT_KEY, "line", "depth", "rank", "int(lcp < depth) as opens"
    )
    bucket = range_bucket(runs, col("rank"), suffixes.count())
    with_interval_counts = with_prefix_sum(
        runs, "opened", "opens", ["depth"], bucket, ["rank"]
    )
    runs = scratch.keep(
        with_interval_counts.selectExpr(
            *DOCUMENT_KEY, "line", "depth", "opened + opens as lcp_interval"
        )
    )

    runs = runs.withColumn(
        "position", struct(col("doc_id").isNull().alias("last"), *DOCUMENT_KEY, "line")
    )
    first_occurrences = runs.groupBy("depth", "lcp_interval").agg(
        F.min("position").alias("earliest")
    )
    return lookup(
        runs, first_occurrences, ["depth", "lcp_interval"], required=True
    ).where("position > earliest")


def _merge_runs(duplicate_runs: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent duplicate runs, returning one row per document."""
    spans = duplicate_runs.select(
        *DOCUMENT_KEY,
        col("line").alias("start"),
        (col("line") + col("depth")).alias("end"),
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("apart", coalesce(col("start") > prev_max_end, lit(True)))
    runs = spans.withColumn("number", count_if("apart").over(doc_window)).groupBy(
        *DOCUMENT_KEY, "number"
    )
    runs = runs.agg(
        struct(
            F.min("start").alias("start"), F.max("end").cast("int").alias("end")
        ).alias("run")
    )
    return runs.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("run")).alias("runs")
    )


def _find_longest_repeats(suffixes: DataFrame) -> DataFrame:
    """Return each document's longest repeat length. A suffix's maximum LCP is always with an adjacent suffix."""
    with_next_lcp = lookup(suffixes, suffixes, {"at": "previous"}, {"next_lcp": "lcp"})
    return with_next_lcp.groupBy(*DOCUMENT_KEY).agg(
        F.max(greatest("lcp", "next_lcp")).alias("longest_repeat")
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], F.size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    # Bind the lines to a lambda variable so the text is split once rather than once per run.
    return array_join(transform(array(split(text, "\n")), get_remaining_lines)[0], "\n")
