"""Tests for the corpus entry points on sample data, against reference SQL over the raw words and lines."""

import pytest

from pumpjack.llm import queries
from pumpjack.storage.scratch import Scratch
from tests.support import assert_same_rows, run_selected_cases, run_sql

# The reference SQL for the last two cases covers only the columns that do not require a model.
CASES = {
    "near_duplicates": queries.near_duplicates,
    "deduplicated_lines": queries.deduplicated_lines,
    "deduplicated_spans": queries.deduplicated_spans,
    "backoff_scores": queries.backoff_scores,
    "quality_counts": queries.quality_verdicts,
    "secret_counts": queries.secret_spans,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    source_dir = str(data_dir / "sf0.01")

    def assert_matches_sql(name):
        expected = run_sql(source_dir, name)
        assert expected.num_rows > 0
        # Round-trip through Parquet so that array elements are nullable, as they are in DuckDB.
        with Scratch(spark) as scratch:
            assert_same_rows(
                scratch.keep(
                    CASES[name](spark, source_dir).select(*expected.column_names)
                ),
                expected,
            )

    return run_selected_cases(request, "name", assert_matches_sql)


@pytest.mark.parametrize("name", CASES)
def test_entry_point_matches_reference_sql(comparisons, name):
    comparisons[name].result()
