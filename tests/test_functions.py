"""Tests for column functions against manually calculated values."""

import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from pumpjack.functions import (
    aggregates,
    dates,
    identifiers,
    masks,
    rules,
    units,
    vocabulary,
)
from pumpjack.functions.attributes import latest_attribute
from pumpjack.functions.ratios import safe_divide, percent_change, positive_ratio
from tests.support import apply_column_function, frame, to_sorted_tuples


def test_unit_conversions(spark):
    assert apply_column_function(
        spark, lambda col: units.to_unit(col, "bbl"), [0.158987294928, None], "double"
    ) == [1, None]
    assert apply_column_function(
        spark, units.to_fahrenheit, [100.0, -40.0], "double"
    ) == [212, -40]
    assert apply_column_function(
        spark, units.to_api_gravity, [999.016, 0.0], "double"
    ) == [pytest.approx(10, abs=1e-3), None]
    assert apply_column_function(
        spark, units.to_minutes_per_foot, [7.3152, 0.0], "double"
    ) == [pytest.approx(60), None]


def test_boe_treats_null_volume_as_zero(spark):
    volumes_df = frame(
        spark, "oil double, gas double", (10.0, 60.0), (5.0, None), (None, None)
    )
    assert to_sorted_tuples(volumes_df.select(units.boe("oil", "gas"))) == [
        (0,),
        (5,),
        (20,),
    ]


def test_parse_typed_date(spark):
    cases = {
        "0": None,
        "1": None,
        "59": "1900-02-28",
        "60": "1900-02-28",
        "61": "1900-03-01",
        "45292": "2024-01-01",
        "123456": None,
        "2024-02-29": "2024-02-29",
        "2023-02-29": None,
        "2024-2-9": None,
        "2024-01-01 10:00": None,
        "1899-12-31": None,
        "1900-01-01": None,
        "2999-01-01": "9999-12-31",
        "0000-01-01": None,
        "n/a": None,
        None: None,
    }
    assert apply_column_function(spark, dates.parse_typed_date, list(cases)) == list(
        cases.values()
    )


def test_combine_date_time_parses_strictly_and_ignores_dst(spark):
    # In the test session's time zone, 02:30 falls in the daylight saving gap on this date.
    day = dates.date_literal(date(2024, 9, 29))
    actual = apply_column_function(
        spark,
        lambda col: dates.combine_date_time(day, col),
        ["02:30:00", None, "24:00:00", "23:59:60", "7:00:00", "noon"],
    )
    assert actual == [
        "2024-09-29 02:30:00",
        "2024-09-29 00:00:00",
        None,
        None,
        None,
        None,
    ]


def test_durations(spark):
    intervals_df = frame(
        spark,
        "id int, start timestamp_ntz, stop timestamp_ntz",
        (1, "2024-01-01 10:55:00", "2024-01-01 11:05:00.25"),
        (2, "2024-09-29 04:00:00", "2024-09-28 23:59:00"),
    )
    durations_df = intervals_df.select(
        "id",
        dates.count_hour_boundaries("start", "stop"),
        dates.seconds_between("start", "stop"),
    )
    assert to_sorted_tuples(durations_df) == [(1, 1, 600.25), (2, -5, -14460)]


def test_is_in_effect_uses_inclusive_bounds(spark):
    date_ranges_df = frame(
        spark,
        "id int, start date, stop date",
        (1, "2025-07-01", "2025-07-01"),
        (2, None, None),
        (3, "2025-07-02", None),
        (4, None, "2025-06-30"),
    )
    assert to_sorted_tuples(
        date_ranges_df.where(dates.is_in_effect("start", "stop", date(2025, 7, 1))),
        "id",
    ) == [(1,), (2,)]


def test_reporting_window_starts_on_year_boundary(spark):
    actual = apply_column_function(
        spark,
        lambda col: dates.in_reporting_window(col, date(2025, 7, 1)),
        ["2022-12-31", "2023-01-01"],
        "date",
    )
    assert actual == [False, True]


def test_vocabulary_standardization(spark):
    assert len(set(vocabulary.STATE_CODES.values())) == 50
    assert apply_column_function(
        spark, vocabulary.standard_state, [" texas ", "tx", "Alberta", None]
    ) == ["TX", "TX", "ALBERTA", None]
    assert apply_column_function(
        spark, vocabulary.standard_status, ["waiting on rig", "si", None]
    ) == ["WAITING_ON_RIG", "SHUT_IN", None]
    assert apply_column_function(
        spark, vocabulary.standard_configuration, ["dr", None]
    ) == ["DIRECTIONAL", "UNKNOWN"]
    assert apply_column_function(
        spark, vocabulary.standard_lift_method, ["Shut In", "pumping", "swab"]
    ) == [None, "ROD_PUMP", "SWAB"]


def test_identifiers(spark):
    assert apply_column_function(spark, identifiers.eid_of, ["410100013", "12345"]) == [
        "100013",
        None,
    ]
    assert apply_column_function(
        spark, identifiers.api_14_of, ["4200112345", "42001"]
    ) == ["42001123450000", None]
    assert apply_column_function(
        spark, lambda col: identifiers.account_part(col, 2), ["701 / 1", "701"]
    ) == ["1", None]
    assert apply_column_function(
        spark, identifiers.county_without_state, ["Elk (TX)", "Elk (tx)"]
    ) == ["Elk", "Elk (tx)"]
    assert apply_column_function(
        spark, identifiers.leading_number, ["5.5 in", "13 3/8", "4.5.1", "x7"]
    ) == [5.5, 13, None, None]


def test_surrogate_keys_do_not_collide(spark):
    pairs_df = frame(
        spark, "a string, b string", ("x", None), ("x", ""), (None, "x"), ("", "x")
    )
    keys_df = pairs_df.select(
        identifiers.surrogate_key("a", "b"),
        identifiers.surrogate_key("a", "b", namespace="unit"),
    )
    assert len({key for row in keys_df.collect() for key in row}) == 8
    assert apply_column_function(spark, identifiers.surrogate_key, ["x"]) == [
        hashlib.md5(b"x").hexdigest()
    ]


def test_band_ranges_are_contiguous(spark):
    actual = apply_column_function(
        spark,
        lambda col: rules.band(col, {500: "a", 2000: "b"}, "c", missing="?"),
        [500.0, 500.5, 2000.5, None],
        "double",
    )
    assert actual == ["a", "b", "c", "?"]


def test_first_matching_rule_wins(spark):
    keywords_by_label = {"Production": ["production"], "Liner": ["liner"]}
    actual = apply_column_function(
        spark,
        lambda col: rules.classify_by_keywords(col, keywords_by_label, "Other"),
        ["LINER, production", "Liner", None],
    )
    assert actual == ["Production", "Liner", "Other"]


def test_ratios(spark):
    pairs_df = frame(
        spark,
        "id int, a double, b double",
        (1, -3.0, 2.0),
        (2, 3.0, 0.0),
        (3, 3.0, -2.0),
    )
    ratios_df = pairs_df.select(
        "id",
        safe_divide("a", "b"),
        positive_ratio("a", "b"),
        percent_change(F.col("a"), F.col("b")),
    )
    assert to_sorted_tuples(ratios_df) == [
        (1, -1.5, None, -250),
        (2, None, None, None),
        (3, None, None, -250),
    ]


def test_aggregates(spark):
    df = frame(
        spark,
        "value double, weight double, day int, label string",
        (4.0, 1.0, 1, "b"),
        (4.0, 1.0, 2, "a"),
        (None, 2.0, 3, "b"),
    )
    actual_df = df.agg(
        aggregates.weighted_mean("value", "weight"),
        aggregates.time_of_max("value", "day"),
        aggregates.join_distinct_sorted("label"),
    )
    assert to_sorted_tuples(actual_df) == [(2, 2, "a, b")]


def test_latest_attribute(spark):
    def make_attr(value, set_at, name="key"):
        return {"name": name, "value": value, "set_at": set_at}

    attribute_lists = [
        [
            make_attr("new", 2),
            make_attr("old", 1),
            make_attr("undated", None),
            None,
            make_attr("other", 9, name="x"),
        ],
        [make_attr("first", 1), make_attr("second", 1)],
        [make_attr("old", 1), make_attr(None, 2)],
        [],
        None,
    ]
    data_type = "array<struct<name string, value string, set_at int>>"
    assert apply_column_function(
        spark, lambda col: latest_attribute(col, "key"), attribute_lists, data_type
    ) == ["new", "second", None, None, None]


def test_pii_masking(spark):
    # All names, email addresses and tax IDs here are synthetic.
    assert apply_column_function(spark, masks.mask_name, ["Émilie", "E", None]) == [
        "É***",
        "E***",
        None,
    ]
    emails = ["jo.doe@mail.test", "no-at-sign", "a@secret@mail.test"]
    assert apply_column_function(spark, masks.mask_email, emails) == [
        "j***@mail.test",
        "n***",
        "a***@mail.test",
    ]
    assert apply_column_function(
        spark, masks.mask_tax_id, ["000-12-3456", "none", None]
    ) == ["***-**-3456", "***-**-", None]
    assert apply_column_function(spark, masks.mask_date, ["1989-06-18"], "date") == [
        "1989-01-01"
    ]
