"""Tests for staging raw CDC rows into current, cleaned records."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from pumpjack.functions.masks import mask_name
from pumpjack.operators.columns import (
    clean_nulls,
    conform_to_schema,
    mask_columns,
    apply_report_labels,
)
from pumpjack.plans.run import evaluate
from pumpjack.sources.seeds import read_seed, write_seed
from pumpjack.sources.tables import (
    ALLOCATIONS,
    LEDGER_LINES,
    OUTSIDE_RECORDS,
    WELL_RECORDS,
)
from tests.support import ALL_FEEDS, arrow_table, frame, to_sorted_tuples


@pytest.mark.parametrize("feed", ALL_FEEDS, ids=lambda feed: feed.name)
def test_declared_schema_matches_sample_data(spark, data_dir, feed):
    source_dir = str(data_dir / "sf0.001")
    assert (
        feed.read(spark, source_dir).dtypes
        == spark.read.parquet(feed.path(source_dir)).dtypes
    )


def test_staging_keeps_latest_version_and_applies_deletes(sources):
    earlier = datetime(2025, 1, 1, 10)
    later = datetime(2025, 1, 1, 11)
    sources.land(
        ALLOCATIONS,
        dict(idrec="deleted", synced_at=later, is_deleted=True),
        dict(idrec="deleted", synced_at=earlier, durdown=1.0),
        dict(idrec="restored", synced_at=earlier, is_deleted=True),
        dict(idrec="restored", synced_at=later, durdown=2.0),
        dict(idrec="restored", synced_at=later, durdown=2.0),
    )
    assert to_sorted_tuples(
        sources.evaluate(ALLOCATIONS.staged()), "idrec", "durdown"
    ) == [("restored", 2)]


def test_null_operation_is_treated_as_delete(sources):
    sources.land(
        LEDGER_LINES,
        dict(gl_id=1, op="u"),
        dict(gl_id=2, op="d"),
        dict(gl_id=3, op=None),
    )
    assert to_sorted_tuples(sources.evaluate(LEDGER_LINES.staged()), "gl_id") == [(1,)]


def test_strings_are_trimmed_recursively_except_ids(sources):
    fields = [{"name": " key ", "value": "  "}, None]
    sources.land(
        WELL_RECORDS,
        dict(
            record_id=" w ",
            kind="accounting",
            well_name=" \tA 1 ",
            county=" ",
            user_fields=fields,
        ),
    )
    sources.land(
        OUTSIDE_RECORDS,
        dict(
            record_id="s",
            kind="gas_statement",
            gas_statement={"contract_id": " c", "meter_number": " 7 "},
        ),
    )
    wells_df = sources.evaluate(WELL_RECORDS.staged("accounting"))
    assert to_sorted_tuples(
        wells_df, "record_id", "well_name", "county", "user_fields"
    ) == [(" w ", "\tA 1", None, [("key", None, None), None])]
    statements_df = sources.evaluate(OUTSIDE_RECORDS.staged("gas_statement"))
    assert to_sorted_tuples(statements_df, "contract_id", "meter_number") == [
        (" c", "7")
    ]


def test_reads_feed_partitioned_by_kind(spark, tmp_path):
    rows = [
        dict(record_id=kind, kind=kind, synced_at="2025-01-01")
        for kind in ("planning", "drilling")
    ]
    pq.write_to_dataset(
        arrow_table(WELL_RECORDS.schema, rows),
        WELL_RECORDS.path(str(tmp_path)),
        ["kind"],
    )
    assert to_sorted_tuples(
        evaluate(spark, str(tmp_path), WELL_RECORDS.staged("drilling")), "record_id"
    ) == [("drilling",)]


def test_conform_to_schema_casts_leniently(spark):
    raw_df = frame(spark, "n string, flag int", ("1.6", 1), ("many", None))
    assert to_sorted_tuples(
        conform_to_schema(
            raw_df, {"count": ("n", "int"), "is_set": ("flag", "boolean")}
        )
    ) == [(2, True), (None, False)]


def test_clean_nulls_replaces_sentinels_and_fills_defaults(spark):
    raw_df = frame(spark, "id int, note string", (0, "."), (1, None), (2, "rent"))
    cleaned_df = clean_nulls(
        raw_df, {"note": "none"}, sentinels={"id": [0], "note": ["."]}
    )
    assert to_sorted_tuples(cleaned_df) == [(1, "none"), (2, "rent"), (None, "none")]


def test_masking_missing_column_raises(spark):
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        mask_columns(frame(spark, "name string", ("x",)), {"surname": mask_name})


def test_report_labels_allow_spaces(spark):
    assert apply_report_labels(
        spark.range(1).withColumn("other", lit(1)), {"id": "Line Id"}
    ).columns == ["Line Id"]


def test_seed_round_trip_preserves_special_characters(spark, output_dir):
    seed_df = frame(
        spark,
        "alias string, id bigint",
        ('a, "b"', 1),
        ("two\nlines", 2),
        ("\ttab\\", 3),
        ("#é", None),
    )
    write_seed(seed_df, output_dir)
    assert to_sorted_tuples(
        read_seed(spark, output_dir, "alias string, id bigint")
    ) == to_sorted_tuples(seed_df)
    with pytest.raises(Exception, match="FAILED_READ_FILE|does not conform"):
        read_seed(spark, output_dir, "name string, id bigint").collect()
