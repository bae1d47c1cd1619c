"""Tests for data quality checks, profiling and anomaly scores."""

from pumpjack.operators import checks, profiling
from tests.support import frame, to_sorted_tuples


def test_rules_count_failures_and_pass_when_condition_is_null(spark):
    df = frame(
        spark,
        "id int, code string, hours int",
        (1, "A", 5),
        (2, "long", -1),
        (3, None, None),
        (4, "B", 25),
    )
    rules = [
        checks.not_null("code"),
        checks.accepted_values("code", ["A", "B"]),
        checks.max_length("code", 4),
        checks.in_range("hours", 0, 24),
        checks.expression("hours_exceed_id", "hours > id"),
    ]
    assert to_sorted_tuples(
        checks.check_rows(df, rules, "id"),
        "rule",
        "failing_rows",
        "first_failing_id",
        "passed",
    ) == [
        ("code_accepted", 1, 2, False),
        ("code_length", 0, None, True),
        ("code_not_null", 1, 3, False),
        ("hours_exceed_id", 1, 2, False),
        ("hours_in_range", 2, 2, False),
    ]


def test_duplicate_keys_are_counted_once_including_null_keys(spark):
    df = frame(spark, "id int", (1,), (1,), (1,), (2,), (None,), (None,))
    assert to_sorted_tuples(
        checks.check_table(df, ["id"], [checks.not_null("id", checks.WARN)])
    ) == [("id_not_null", "warn", 6, 2), ("unique_key", "error", 6, 2)]
    assert to_sorted_tuples(checks.duplicate_keys(df, ["id"])) == [(1, 3), (None, 2)]


def test_referential_integrity(spark):
    child_df = frame(
        spark, "a int, b string", (1, None), (9, None), (9, None), (None, None)
    )
    parent_dfs = {"a": frame(spark, "id int", (1,)), "b": frame(spark, "id string")}
    assert to_sorted_tuples(checks.check_references(child_df, parent_dfs)) == [
        ("a", 3, 2, 1, False),
        ("b", 0, 0, 0, True),
    ]


def test_differing_rows_tolerates_only_rounding_errors(spark):
    schema = "id int, value double, note string"
    expected_df = frame(
        spark,
        schema,
        (1, 1.0, None),
        (2, 1.0, "x"),
        (3, None, "x"),
        (4, 1.0, "x"),
        (None, 0.0, "x"),
    )
    actual_df = frame(
        spark,
        schema,
        (1, 1 + 1e-12, None),
        (2, 1.0, None),
        (3, 0.0, "x"),
        (5, 1.0, "x"),
        (None, 0.0, "x"),
    )
    assert to_sorted_tuples(
        checks.differing_rows(expected_df, actual_df, ["id"]), "id"
    ) == [(2,), (3,), (4,), (5,)]


def test_profile_computes_min_and_max_in_native_column_type(spark):
    df = frame(
        spark, "n int, empty string", (9, None), (10, None), (10, None), (None, None)
    )
    assert to_sorted_tuples(profiling.profile(df, ["n", "empty"])) == [
        ("empty", 4, 4, 0, None, None),
        ("n", 4, 1, 2, "9", "10"),
    ]


def test_top_value_percentages_use_total_row_count(spark):
    df = frame(spark, "code string", ("b",), ("b",), (None,), ("a",))
    result_df = profiling.get_top_values(df, ["code"], 2)
    assert to_sorted_tuples(result_df, "value_rank", "value", "share_pct") == [
        (1, "b", 50),
        (2, "a", 25),
    ]


def test_longest_gap_within_and_across_seconds(spark):
    timestamps = [
        "2024-01-01 10:00:00.1",
        "2024-01-01 10:00:00.8",
        "2024-01-01 10:00:01.0",
        "2024-01-02 00:00:00.5",
        "2024-01-02 00:01:00",
        "2024-01-03 05:00:00",
        "2024-01-03 05:00:00",
    ]
    df = frame(
        spark, "moment timestamp_ntz", *((timestamp,) for timestamp in timestamps)
    )
    assert to_sorted_tuples(profiling.get_longest_daily_gap(df, "moment")) == [
        ("2024-01-01", 0.7),
        ("2024-01-02", 59.5),
    ]


def test_anomaly_detection_requires_nonzero_historical_variance(spark):
    daily_df = frame(
        spark, "day int, value double", (1, 0.1), (2, 0.1), (3, 0.1), (4, 4.1), (5, 9.1)
    )
    scored_df = profiling.flag_anomalies(daily_df, "day", 3)
    assert to_sorted_tuples(scored_df, "day", "z_score", "is_anomaly")[2:] == [
        (3, None, False),
        (4, None, False),
        (5, 4, True),
    ]
