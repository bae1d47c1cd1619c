"""Tests for suffix array construction and line deduplication against brute-force references."""

import random
from collections import defaultdict
from os.path import commonprefix

from pyspark.sql.functions import length, lit, xxhash64

from corpus_pipeline import deduplicate_lines
from pumpjack.llm.line_dedup import ADDED_COLUMNS, remove_repeated_lines
from pumpjack.llm.queries import deduplicated_lines
from pumpjack.llm.suffix_array import with_suffix_array
from pumpjack.storage.scratch import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    uses_python_udf,
    with_conflicting_columns,
    words_of,
)
from tests.support import frame, to_sorted_tuples


def brute_force_line_dedup(texts, min_blank_chars):
    """Yield (deduplicated text, removed line count, longest repeat) per text by enumerating every run of lines."""
    lines_by_doc = [[] if text is None else text.split("\n") for text in texts]
    occurrences_by_run = defaultdict(list)
    for doc_id, lines in enumerate(lines_by_doc):
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                occurrences_by_run[tuple(lines[start:end])].append((doc_id, start))
    removed_positions, longest_repeat = set(), [0] * len(texts)
    for run, occurrences in occurrences_by_run.items():
        for doc_id, _ in occurrences * (len(occurrences) > 1):
            longest_repeat[doc_id] = max(longest_repeat[doc_id], len(run))
        if (
            any(map(words_of, run))
            or sum(len(line) + 1 for line in run) >= min_blank_chars
        ):
            removed_positions |= {
                (doc_id, start + offset)
                for doc_id, start in occurrences[1:]
                for offset in range(len(run))
            }
    for doc_id, lines in enumerate(lines_by_doc):
        remaining_lines = [
            line
            for line_index, line in enumerate(lines)
            if (doc_id, line_index) not in removed_positions
        ]
        yield texts[doc_id] and "\n".join(remaining_lines), len(lines) - len(
            remaining_lines
        ), longest_repeat[doc_id]


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(0)
    sequences = [
        [1] * 19,
        [1, 2] * 9,
        [1, 2] * 9,
        *(rng.choices([1, 2, 3], k=25) for _ in range(6)),
    ]
    rows = [
        (100 * i + pos, i, symbol)
        for i, sequence in enumerate(sequences)
        for pos, symbol in enumerate([*sequence, -1 - i])
    ]
    with Scratch(spark) as scratch:
        suffix_array_df = with_suffix_array(
            scratch.keep(frame(spark, "at long, sequence int, symbol long", *rows)),
            scratch,
        )
        actual = (
            suffix_array_df.withColumn("letter", xxhash64("symbol"))
            .orderBy("rank")
            .collect()
        )

    symbol_hashes = {row.at: row.letter for row in actual}
    suffixes = [
        [
            symbol_hashes[pos]
            for pos in range(row.at, row.at // 100 * 100 + 100)
            if pos in symbol_hashes
        ]
        for row in actual
    ]
    assert suffixes == sorted(suffixes) and [row.rank for row in actual] == list(
        range(len(rows))
    )
    assert [row.previous for row in actual] == [None] + [row.at for row in actual[:-1]]
    assert [row.lcp for row in actual] == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    common_lines = ["", "a", "é", "bb", "four", "a much longer line"]

    def generate_line():
        return rng.choice(common_lines) if rng.random() < 0.9 else str(rng.random())

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(generate_line() for _ in range(rng.randint(1, 14)))
            for _ in range(120)
        ),
        "x\n" * 12,
    ]
    texts += [texts[20], texts[21] + "\nnew ending"]
    texts += [
        "\n".join(rng.choices(["", "", " ", "\t  ", " " * 8, generate_line()], k=12))
        for _ in range(60)
    ]
    deduped_rows = collect_sorted_by_id(
        remove_repeated_lines(documents(spark, texts), min_blank_chars=9)
    )
    actual = [
        (row["text"], row["n_removed_lines"], row["longest_repeat"])
        for row in deduped_rows
    ]
    assert actual == list(brute_force_line_dedup(texts, 9))


def test_keeps_short_footer_only_in_first_document(spark, tmp_path):
    # The footer and texts are synthetic.
    texts = [
        f"top {i}\n\nbody {i}\nAll rights reserved.\nend {i}" for i in range(30)
    ] + ["a\nok\nb", "c\nok\nd"]
    expected = [
        texts[0],
        *(f"top {i}\n\nbody {i}\nend {i}" for i in range(1, 30)),
        "a\nok\nb",
        "c\nd",
    ]
    docs = documents(spark, texts).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for deduped_df in deduplicated_lines(spark, str(tmp_path)), deduplicate_lines(
        spark, docs, str(tmp_path)
    ):
        assert [
            (row["text"], row["n_chars"]) for row in collect_sorted_by_id(deduped_df)
        ] == [(text, len(text)) for text in expected]


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(spark):
    footer = "f" * 49
    long_text = "\n".join(map(str, range(100_000)))
    rows = [
        (None, f"{footer}\nmine"),
        (1, f"ok\nfirst\n{footer}"),
        (1, f"ok\nfirst\n{footer}"),
        (2, f"{footer}\n{long_text}\nfirst\n{footer}"),
        (2, "ok\nother"),
        (3, footer),
    ]
    docs = with_conflicting_columns(frame(spark, "doc_id long, text string", *rows))
    deduped_df = remove_repeated_lines(docs.withColumn("Longest_Repeat", lit("old")))
    assert deduped_df.columns == [
        *docs.columns,
        *ADDED_COLUMNS,
    ] and not uses_python_udf(deduped_df)
    assert to_sorted_tuples(deduped_df, "doc_id", "text", "removed_runs") == [
        (1, rows[1][1], []),
        (1, rows[1][1], []),
        (2, long_text, [(0, 1), (100_001, 100_003)]),
        (2, "other", [(0, 1)]),
        (3, "", [(0, 1)]),
        (None, "mine", [(0, 1)]),
    ]


def test_handles_duplicate_free_and_empty_input(spark):
    assert to_sorted_tuples(
        remove_repeated_lines(documents(spark, ["a\nb", None])), "text"
    ) == [("a\nb",), (None,)]
    assert remove_repeated_lines(documents(spark, [])).collect() == []
