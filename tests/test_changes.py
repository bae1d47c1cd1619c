"""Tests that diffs between table versions match a full row comparison at a fraction of the cost."""

import json
import random
from collections import Counter
from datetime import date
from itertools import combinations
from pathlib import Path

import pytest

from pumpjack.cli import main
from pumpjack.marts.ledger.restatements import compute_restatements
from pumpjack.plans.change_sets import CHANGE_TRACKED_TABLES, table_changes
from pumpjack.plans.run import load_and_diff_since
from pumpjack.session import run_concurrently
from pumpjack.storage.history import diff_versions, diff_rows
from pumpjack.storage.layout import Layout
from pumpjack.storage.replica import apply_changes
from pumpjack.storage.table import StoredTable, read_table
from tests.support import configured, frame, rows_moved, to_sorted_tuples, unreadable

SCHEMA = "id int, day date, well string"
LAYOUTS = {
    "folders": Layout(period_of="day"),
    "buckets": Layout(period_of="day", bucket_by=["id"], buckets=2),
    "plain files": Layout(
        period_of="day", bucket_by=["id"], buckets=2, plain_files=True
    ),
}


def brute_force_diff(old_rows, new_rows, key_columns):
    """Return the (before, after) rows for each changed key."""
    old, new = (
        {tuple(row[name] for name in key_columns): row for row in rows}
        for rows in (old_rows, new_rows)
    )
    return {
        key: (old.get(key), new.get(key))
        for key in old.keys() | new.keys()
        if old.get(key) != new.get(key)
    }


@pytest.mark.parametrize("layout", LAYOUTS)
def test_diff_between_any_two_versions_matches_brute_force_diff(
    spark, output_dir, layout
):
    rng = random.Random(3)
    table = StoredTable(spark, output_dir, ["id"], LAYOUTS[layout])

    def make_random_df(ids, *fixed_rows):
        random_rows = [
            (n, rng.choice([None, "2023-05-05", "2024-05-05"]), rng.choice([None, "a"]))
            for n in ids
        ]
        return frame(spark, SCHEMA, *random_rows, *fixed_rows)

    table.publish(
        table.write(make_random_df(range(20), (99, "2001-01-01", "never touched")))
    )
    for batch in range(3):
        deleted_keys_df = frame(spark, "id int", *zip(rng.sample(range(30), 6)))
        table.publish(
            table.merge(
                table.current(),
                make_random_df(rng.sample(range(30), 12)),
                deleted_keys_df,
            )
        )
        if batch == 1:
            table.compact()
    versions = list(table.history())[::-1]
    snapshots = {version.number: table.read(version).collect() for version in versions}

    def assert_diff_matches(old, new):
        expected = brute_force_diff(
            snapshots[old.number], snapshots[new.number], ["id"]
        )
        actual = [
            (tuple(row.key), (row.before, row.after))
            for row in diff_versions(table, old, new).collect()
        ]
        assert (dict(actual), len(actual)) == (expected, len(expected))

    version_pairs = [*combinations(versions, 2), versions[-1:] * 2]
    run_concurrently(
        spark, *(lambda pair=pair: assert_diff_matches(*pair) for pair in version_pairs)
    )


def test_diff_of_small_merge_reads_only_a_few_row_groups_or_rewritten_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pumpjack.storage.layout.ROWS_PER_ROW_GROUP", 1024)
    df = spark.range(100_000).selectExpr(
        "int(id)", "make_date(2021 + id % 4, 1, 1) as day", "'a' as well"
    )
    for layout in ("buckets", "plain files"):
        table = StoredTable(spark, str(tmp_path / layout), ["id"], LAYOUTS[layout])
        table.publish(old := table.write(df))
        table.publish(table.merge(old, frame(spark, SCHEMA, (4, "2021-01-01", "b"))))

        def collect_changes():
            return to_sorted_tuples(
                diff_versions(table, old, table.current()),
                "key.id",
                "change_type",
                "changed_columns",
            )

        if layout == "buckets":
            with (
                configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
                rows_moved(spark) as metrics,
            ):
                assert collect_changes() == [(4, "updated", ["well"])]
            assert metrics["read"] < 10_000 and metrics["shuffled"] < 100
        else:
            unchanged_files = set(old.paths()) & set(table.current().paths())
            with unreadable(
                [Path(table.location.path, file) for file in unchanged_files]
            ):
                assert (collect_changes(), len(unchanged_files)) == (
                    [(4, "updated", ["well"])],
                    7,
                )


def test_diff_handles_schema_changes_variants_and_null_keys_and_ignores_stale_rows(
    spark, output_dir, tmp_path, capsys
):
    replica = StoredTable(spark, output_dir, ["id"])

    def load_batch(*rows, drop_columns=()):
        raw_df = frame(
            spark, "id int, synced_at int, body string, remark string", *rows
        )
        apply_changes(
            replica,
            raw_df.selectExpr(
                "id", "synced_at", "parse_json(body) as body", "remark"
            ).drop(*drop_columns),
        )
        return replica.current()

    def collect_changes(old, new):
        return to_sorted_tuples(
            diff_versions(replica, old, new), "key.id", "changed_columns"
        )

    v1 = load_batch((1, 5, '{"a": 1}', "x"), (2, 5, "[]", None), (None, 5, "1", None))
    v2 = load_batch(
        (1, 4, '{"a": 0}', None), (None, 6, "2", None), drop_columns=["remark"]
    )
    v3 = load_batch((2, 6, "[]", "y"))
    assert collect_changes(v1, v2) == [(None, ["synced_at", "body"])]
    assert collect_changes(v2, v3) == [(2, ["synced_at", "remark"])]
    assert collect_changes(v1, v3) == [
        (1, ["remark"]),
        (2, ["synced_at", "remark"]),
        (None, ["synced_at", "body"]),
    ]

    main(["changes", output_dir, "--since", "2", "--output", str(tmp_path / "feed")])
    assert capsys.readouterr().out == "3\n"
    assert to_sorted_tuples(
        read_table(spark, str(tmp_path / "feed")), "before.remark", "after.remark"
    ) == [(None, "y")]
    with pytest.raises(SystemExit, match="no version 9"):
        main(
            ["changes", output_dir, "--since", "9", "--output", str(tmp_path / "feed")]
        )


def test_change_feed_lists_only_changed_rows_and_can_be_rerun(
    spark, data_dir, output_dir
):
    source_dir = str(data_dir / "sf0.01")
    changes = table_changes(
        spark, source_dir, output_dir, since=date(2024, 7, 1)
    ).collect()
    expected = Counter()
    for model in CHANGE_TRACKED_TABLES:
        table = StoredTable(spark, f"{output_dir}/{model.name}")
        new_rows, old_rows = (
            table.read(version).collect() for version in table.history()
        )
        for key, (before, after) in brute_force_diff(
            old_rows, new_rows, model.key
        ).items():
            change_type = (
                "inserted"
                if before is None
                else "deleted" if after is None else "updated"
            )
            expected[
                model.name,
                change_type,
                *(str(value) for value in key if value is not None),
            ] += 1
    actual = Counter(
        (row.table_name, row.change_type, *map(str, json.loads(row.key).values()))
        for row in changes
    )
    assert actual == expected
    assert {row.change_type for row in changes} == {"inserted", "updated", "deleted"}

    assert table_changes(
        spark, source_dir, output_dir, since=date(2024, 7, 1)
    ).count() == len(changes)
    with pytest.raises(ValueError, match="none of its loads ended there"):
        load_and_diff_since(
            spark, source_dir, output_dir, CHANGE_TRACKED_TABLES[:1], date(2024, 8, 1)
        )


def test_restatements_match_hand_calculated_values(spark):
    def make_ledger_df(*lines):
        df = frame(
            spark,
            "gl_id int, sub_account string, journal_month date, is_posted boolean, net int",
            *lines,
        )
        return df.selectExpr(
            "*",
            "string(null) company_code",
            "'701' main_account",
            "decimal(net) net_value",
        )

    november = "2024-11-01"
    december = "2024-12-01"
    january = "2025-01-01"
    at_close_df = make_ledger_df(
        (1, "1", november, True, 10),
        (2, "1", november, True, 20),
        (3, "1", november, True, 40),
        (4, "1", december, None, 80),
        (5, "1", december, True, 160),
        (6, "2", december, True, 320),
    )
    current_df = make_ledger_df(
        (1, "1", november, True, 11),
        (3, "2", november, True, 40),
        (4, "1", december, True, 80),
        (5, "1", january, True, 160),
        (6, "2", december, True, 320),
        (7, "1", january, True, 9),
        (8, "1", None, True, 9),
    )
    result_df = compute_restatements(
        diff_rows(at_close_df, current_df, ["gl_id"]), closed_on=date(2025, 1, 10)
    )
    assert [
        (row[2], row[3], *map(float, row[4:])) for row in to_sorted_tuples(result_df)
    ] == [
        ("1", november, 0, 2, 1, 0, -60, 1, -59),
        ("1", december, 1, 1, 0, 80, -160, 0, -80),
        ("2", november, 1, 0, 0, 40, 0, 0, 40),
    ]
