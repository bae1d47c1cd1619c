"""Tests for the lookup, matching, ranking, reshaping and upsert operators."""

import pytest

from pumpjack.operators.changes import SchemaChangeError, align_schema, upsert
from pumpjack.operators.joins import (
    LookupStep,
    drop_matching,
    keep_matching,
    lookup,
    chain_lookups,
)
from pumpjack.operators.matching import (
    apply_aliases,
    resolve_entity,
    resolve_polymorphic,
)
from pumpjack.operators.ranking import (
    get_first_per_key,
    get_latest_and_prior,
    get_rows_at_latest_date,
)
from pumpjack.operators.reshape import (
    outer_join_summaries,
    count_rows_by_table,
    union_distinct_keys,
    unpivot_metrics,
)
from tests.support import frame, to_sorted_tuples


@pytest.fixture
def facts(spark):
    return frame(
        spark, "id int, parent string", (1, "a"), (2, "missing"), (3, None), (4, "")
    )


@pytest.fixture
def parents(spark):
    return frame(spark, "parent string, name string", ("a", "A"), (None, "nameless"))


def test_null_join_keys_match_only_in_null_safe_joins(facts, parents):
    assert to_sorted_tuples(lookup(facts, parents, "parent"), "id", "name") == [
        (1, "A"),
        (2, None),
        (3, None),
        (4, None),
    ]
    assert to_sorted_tuples(lookup(facts, parents, "parent", required=True), "id") == [
        (1,)
    ]
    assert to_sorted_tuples(keep_matching(facts, parents, "parent"), "id") == [(1,)]
    assert to_sorted_tuples(
        keep_matching(facts, parents, "parent", nulls_match=True), "id"
    ) == [(1,), (3,)]
    assert to_sorted_tuples(drop_matching(facts, parents, "parent"), "id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_chain_lookups_preserves_unmatched_rows(spark, facts, parents):
    regions_df = frame(spark, "code string, region string", ("A", "north"))
    joined_df = chain_lookups(
        facts, LookupStep(parents, "parent"), LookupStep(regions_df, {"name": "code"})
    )
    assert to_sorted_tuples(joined_df, "id", "region") == [
        (1, "north"),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_resolve_polymorphic_takes_type_from_key_and_attributes_from_first_match(spark):
    lines_df = frame(
        spark,
        "id int, company int, vendor int",
        (1, 9, 1),
        (2, None, 1),
        (3, None, None),
    )
    tables = {
        "Company": frame(
            spark, "id int, code string, name string", (1, "C", "company")
        ),
        "Vendor": frame(spark, "id int, code string, name string", (1, "V", "vendor")),
    }
    resolved_df = resolve_polymorphic(
        lines_df, "party", {"Company": "company", "Vendor": "vendor"}, tables
    )
    assert to_sorted_tuples(resolved_df, "id", "party_type", "party_code") == [
        (1, "Company", "V"),
        (2, "Vendor", "V"),
        (3, None, None),
    ]


def test_resolve_entity_uses_fallback_key_without_duplicating_rows(spark):
    wells_df = frame(
        spark,
        "eid string, unit string, api string, operated boolean",
        ("1", "u1", "shared", None),
        ("2", "u2", "shared", True),
        ("3", None, None, True),
    )
    units_df = frame(
        spark,
        "unit string, api string",
        ("u1", "shared"),
        ("u8", "shared"),
        ("u9", None),
        ("shared", "u1"),
    )
    resolved_df = resolve_entity(
        units_df, wells_df, "eid", {"id": "unit", "api": "api"}, "operated desc, eid"
    )
    assert to_sorted_tuples(resolved_df, "unit", "eid", "matched_by") == [
        ("shared", None, "none"),
        ("u1", "1", "id"),
        ("u8", "2", "api"),
        ("u9", None, "none"),
    ]


def test_alias_matching_is_case_insensitive(spark):
    aliases_df = frame(spark, "alias string, company int", ("Acme", 2), ("acme", 1))
    names_df = frame(spark, "name string", ("ACME",), ("other",))
    assert to_sorted_tuples(
        apply_aliases(names_df, "name", aliases_df, "company", "found")
    ) == [("ACME", 1), ("other", None)]


def test_ranking_operators(spark):
    df = frame(
        spark,
        "key string, day int, id int",
        ("a", 2, 1),
        ("a", 2, 2),
        ("a", None, 3),
        (None, None, 4),
    )
    assert to_sorted_tuples(
        get_first_per_key(df, ["key"], "day desc, id desc"), "id"
    ) == [(2,), (4,)]
    assert to_sorted_tuples(get_rows_at_latest_date(df, ["key"], "day"), "id") == [
        (1,),
        (2,),
    ]
    assert to_sorted_tuples(
        get_latest_and_prior(df, ["key"], "day desc, id desc", ["id"])
    ) == [("a", 2, 1), (None, 4, None)]


def test_reshape_operators(spark):
    costs_df = frame(spark, "key string, cost double", ("a", 1.0), (None, 2.0))
    hours_df = frame(spark, "key string, hours double", ("b", 3.0), (None, 0.0))
    joined_df = outer_join_summaries([costs_df, hours_df], ["key"])
    assert to_sorted_tuples(joined_df) == [("a", 1, None), ("b", None, 3), (None, 2, 0)]
    assert to_sorted_tuples(
        union_distinct_keys([costs_df.select("key"), joined_df.select("key")])
    ) == [("a",), ("b",)]
    assert to_sorted_tuples(
        count_rows_by_table({"some": costs_df, "none": hours_df.limit(0)})
    ) == [("none", 0), ("some", 2)]
    unpivoted_df = unpivot_metrics(joined_df, ["key"], {"time": ["hours"]})
    assert to_sorted_tuples(unpivoted_df) == [
        ("b", "hours", "time", 3),
        (None, "hours", "time", 0),
    ]


def test_upsert_is_idempotent(spark):
    target_df = frame(spark, "id int, value string", (1, "old"), (2, "old"))
    changes_df = frame(spark, "id int, value string", (1, "new"), (3, "new"))
    changed_keys_df = frame(spark, "id int", (1,), (2,), (3,))
    merged_df = upsert(target_df, changes_df, ["id"], replaced=changed_keys_df)
    assert (
        to_sorted_tuples(merged_df)
        == to_sorted_tuples(
            upsert(merged_df, changes_df, ["id"], replaced=changed_keys_df)
        )
        == [(1, "new"), (3, "new")]
    )


def test_upsert_updates_only_specified_columns(spark):
    target_df = frame(
        spark,
        "id int, value string, created string",
        (1, "old", None),
        (2, "old", "then"),
    )
    changes_df = frame(
        spark,
        "id int, value string, created string",
        (1, "new", "now"),
        (3, "new", "now"),
    )
    merged_df = upsert(target_df, changes_df, ["id"], update_columns=["value"])
    assert to_sorted_tuples(merged_df) == [
        (1, "new", None),
        (2, "old", "then"),
        (3, "new", "now"),
    ]


def test_align_schema_syncs_or_rejects_schema_changes(spark):
    target_df = frame(spark, "id int, old string", (1, "x"))
    incoming_df = frame(spark, "new date, id bigint")
    assert align_schema(target_df, incoming_df, "sync").dtypes == incoming_df.dtypes
    with pytest.raises(SchemaChangeError, match="old"):
        align_schema(target_df, incoming_df, "fail")
