"""Tests for sequence and graph operators, checked against plain Python implementations on random data."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from pumpjack.operators.graphs import connected_components, trace_roots
from pumpjack.operators.sequences import (
    build_calendar,
    fill_missing_days,
    forward_fill,
    assign_run_ids,
    trailing_sum,
    add_validity_intervals,
)
from pumpjack.storage.scratch import Scratch
from tests.support import configured, frame, to_sorted_tuples

START = date(2024, 1, 1)


def test_calendar_excludes_end_date_and_flags_weekdays(spark):
    calendar_df = build_calendar(spark, date(2024, 3, 29), date(2024, 4, 2))
    assert to_sorted_tuples(
        calendar_df, "calendar_date", "fiscal_quarter", "is_weekday"
    ) == [
        ("2024-03-29", 1, True),
        ("2024-03-30", 1, False),
        ("2024-03-31", 1, False),
        ("2024-04-01", 2, True),
    ]


def test_trailing_sum_by_days_and_by_rows(spark):
    daily_df = frame(
        spark,
        "key int, day date, value double",
        (1, "2024-01-01", 10.0),
        (1, "2024-01-20", 5.0),
    )
    sums_df = daily_df.select(
        "day",
        *(trailing_sum("value", ["key"], "day", 7, unit) for unit in ("days", "rows"))
    )
    assert to_sorted_tuples(sums_df) == [
        ("2024-01-01", None, None),
        ("2024-01-20", 0, 10),
    ]


def test_fill_missing_days_has_no_gap_limit(spark):
    daily_df = frame(
        spark,
        "key int, day date, value int",
        (1, "1990-01-01", 5),
        (1, "2024-01-01", 7),
    )
    filled_df = fill_missing_days(daily_df, ["key"], "day", pad_days=2)
    n_days = (START - date(1990, 1, 1)).days + 3
    summary_df = filled_df.agg(
        count("*"),
        count_distinct("day"),
        count_if("is_filled"),
        F.sum("value"),
        F.max("day"),
    )
    assert to_sorted_tuples(summary_df) == [
        (n_days, n_days, n_days - 2, 12, "2024-01-03")
    ]


def test_forward_fill_uses_last_non_null_value(spark):
    df = frame(
        spark, "line int, header string", (3, None), (1, None), (2, "A"), (4, "B")
    )
    assert to_sorted_tuples(forward_fill(df, ["line"], ["header"])) == [
        (1, None),
        (2, "A"),
        (3, "A"),
        (4, "B"),
    ]


def test_run_ids_match_sequential_scan(spark):
    rng = random.Random(1)
    days = [None, *(START + timedelta(n) for n in range(60))]
    records = [
        (
            n,
            rng.choice("ab") if n % 3 else None,
            rng.choice(days),
            rng.choice([True] * 6 + [False, None]),
        )
        for n in range(300)
    ]

    expected = {}
    for key in ("a", "b", None):
        previous = None
        for record in sorted(
            (r for r in records if r[1] == key), key=lambda r: (r[2] or date.max, r[0])
        ):
            record_id, _, day, can_extend = record
            extends_run = (
                can_extend and day and previous and previous[2] == day - timedelta(1)
            )
            expected[record_id] = expected[previous[0]] if extends_run else record_id
            previous = record

    df = frame(spark, "id int, key string, day date, single boolean", *records)
    assert (
        dict(
            to_sorted_tuples(
                assign_run_ids(df, ["key"], "day", "id", col("single")), "id", "run_id"
            )
        )
        == expected
    )
    assert len(set(expected.values())) < len(records)


def test_validity_intervals_handle_key_spanning_range_partitions(spark):
    rng = random.Random(2)
    changes = [
        (
            n,
            rng.choice(["hot"] * 5 + ["a", "z"]),
            datetime(2024, 1, 1) + timedelta(hours=rng.choice([0, rng.randrange(900)])),
        )
        for n in range(400)
    ]
    expected = []
    for key in ("hot", "a", "z"):
        newest_first = sorted(
            (c for c in changes if c[1] == key),
            key=lambda c: (c[2], c[0]),
            reverse=True,
        )
        end_dates = [
            None,
            *(str(change[2].date() - timedelta(1)) for change in newest_first),
        ]
        expected += [
            (change[0], end_dates[rank], rank + 1)
            for rank, change in enumerate(newest_first)
        ]

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = add_validity_intervals(
            frame(spark, "id int, key string, at timestamp_ntz", *changes),
            ["key"],
            "at",
            "id",
        )
        assert to_sorted_tuples(result_df, "id", "valid_to", "recency") == sorted(
            expected
        )


def test_trace_roots_handles_long_chains_stars_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {node: 5 for node in range(100, 200)}
    parents |= {300: 300, 301: 302, 302: 303, 303: 304, 304: 301} | {
        node: node - 1 for node in range(305, 500)
    }

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    with Scratch(spark) as scratch:
        result_df = trace_roots(
            frame(spark, "node int, parent int", *parents.items()), scratch
        )
        assert to_sorted_tuples(result_df) == sorted(
            (node, *find_root_and_depth(node)) for node in parents
        )


@pytest.mark.parametrize("shape", ["shuffled path", "random"])
def test_connected_components_match_union_find(spark, shape):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 60)
    edges = (
        list(zip(nodes, nodes[1:]))
        if shape == "shuffled path"
        else [tuple(rng.choices(nodes, k=2)) for _ in range(45)]
    )

    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)

    with Scratch(spark) as scratch:
        result_df = connected_components(frame(spark, "a int, b int", *edges), scratch)
        assert to_sorted_tuples(result_df) == sorted(
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        )
