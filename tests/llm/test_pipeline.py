"""Tests for the corpus pipeline stages, run in sequence and in isolation."""

import random

import pytest

from corpus_pipeline import STAGES, run
from pumpjack.storage.scratch import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import frame, to_sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, epoch string, removed_runs string"


def land(spark, source_dir, rows):
    docs = with_conflicting_columns(
        frame(
            spark, SCHEMA, *((*row, len(row[1] or ""), "mine", "mine") for row in rows)
        )
    )
    docs.write.parquet(str(source_dir / "documents.parquet"))
    spark.range(100).selectExpr("id as doc_id", "1 as quality").write.parquet(
        str(source_dir / "labels.parquet")
    )
    return docs


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_random_text(rng, 100) for _ in range(100)]
    unique_line = generate_random_text(rng, 100)
    edge_cases = {
        100: None,
        101: "",
        102: generate_random_text(rng, 100).replace(" ", "### "),
        103: clean_texts[0],
        104: f"{clean_texts[1]}\n{unique_line}",
        105: clean_texts[2] + " changed",
        106: f"{clean_texts[4]}\n{generate_random_text(rng, 49)}\n{clean_texts[5]}",
        None: generate_random_text(rng, 20_000),
    }
    rows = [
        (i, text, "en", "small" if i in range(10) else None)
        for i, text in [*enumerate(clean_texts), *edge_cases.items()]
    ]
    docs = land(spark, tmp_path, [*rows, rows[3]])

    results, columns = {}, docs.columns
    with Scratch(spark) as scratch:
        for name, stage in STAGES:
            assert docs.columns == columns
            docs = scratch.keep(stage(spark, docs, str(tmp_path)))
            results[name] = docs.toArrow().sort_by("doc_id").to_pydict()

    ids_by_stage = {name: result["doc_id"] for name, result in results.items()}
    ids_with_duplicate = sorted([*range(100), 3])
    assert ids_by_stage["quality_rules"] == [
        *ids_with_duplicate,
        103,
        104,
        105,
        106,
        None,
    ]
    assert ids_by_stage["line_dedup"] == [*ids_with_duplicate, 104, 105, None]
    assert ids_by_stage["near_dedup"] == [*range(100), 104, None]
    assert results["near_dedup"]["text"] == [
        *clean_texts,
        unique_line,
        edge_cases[None],
    ]
    assert results["near_dedup"]["n_chars"] == [
        len(text) for text in results["near_dedup"]["text"]
    ]
    assert results["source_mixing"]["source"].count("small") == 40
    assert {
        *results["source_mixing"]["epoch"],
        *results["source_mixing"]["removed_runs"],
    } == {"mine"}
    assert ids_by_stage["piece_encoding"] == ids_by_stage["source_mixing"] and all(
        results["piece_encoding"]["round_trip"]
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [8, 8, None]),
        ("line_dedup", [0, 1, 2, 3, 4, 5, 6, 8, 8, None]),
        ("near_dedup", [0, 1, 2, 3, 4, 5, 6, 8, None]),
        ("source_mixing", [*range(9), 8, None]),
        ("piece_encoding", [*range(9), 8, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, expected
):
    rng = random.Random(1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(8, generate_random_text(rng, 60))] * 2,
        (None, generate_random_text(rng, 20_000)),
    ]
    docs = land(spark, tmp_path, [(*row, None, None) for row in rows])
    assert [
        doc_id
        for (doc_id,) in to_sorted_tuples(
            dict(STAGES)[name](spark, docs, str(tmp_path)), "doc_id"
        )
    ] == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    land(spark, tmp_path, [])
    assert to_sorted_tuples(run(spark, str(tmp_path)), "doc_id", "ids") == []
