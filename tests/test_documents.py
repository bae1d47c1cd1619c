"""Tests for JSON parsing. The malformed documents are synthetic."""

import re

from pyspark.sql.functions import col

from pumpjack.marts.planning.forecasts import forecast_parameters, forecast_segments
from pumpjack.operators.documents import explode_series, json_number, parse_json
from pumpjack.plans.run import store
from pumpjack.sources.tables import PLANNING_DOCS
from tests.support import apply_column_function, frame, to_sorted_tuples


def count_json_parses(df):
    """Count the JSON parsing expressions in the DataFrame's optimized plan."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return len(
        re.findall("parseJson|from_json|lengthOfJsonArray|get_json_object", plan)
    )


def test_malformed_json_is_null_and_type_mismatches_preserve_other_values(spark):
    cases = {
        '{"A": 1, "L": [{"B": "x"}]}': ("1", ["x"]),
        '{"L": [{"B": 1}, 2, null, {"B": "y"}], "A": "z"}': (
            "z",
            ["1", None, None, "y"],
        ),
        '{"L": "none", "A": 2}': ("2", None),
        '{"a": 1}': (None, None),
        '{"A": 1, "L": [{"B": 1}': (None, None),
        '{"A": 1': (None, None),
        '{"A": 1}}': (None, None),
        '{"A": 1} trailing': (None, None),
        '{"A": 9}, "x": 1': (None, None),
        '{"A": 9, "L": 5}} junk': (None, None),
        '{"A": 9}, {"A": 8}': (None, None),
        '{"A": 9}] junk': (None, None),
        '{"A": 9}, "_complete": true}': (None, None),
        "{'A': 1}": (None, None),
        '[{"A": 1}]': (None, None),
        "null": (None, None),
        "": (None, None),
        None: (None, None),
    }
    documents_df = frame(spark, "id int, body string", *enumerate(cases))
    parsed_df = parse_json(
        documents_df, "body", "struct<A string, L array<struct<B string>>>"
    )
    assert [
        row[1:] for row in to_sorted_tuples(parsed_df, "id", "body.A", "body.L.B")
    ] == list(cases.values())


def test_document_is_parsed_once_when_referenced_multiple_times(spark):
    documents_df = spark.range(1).select(col("id").cast("string").alias("body"))
    result_df = (
        parse_json(documents_df, "body", "struct<A string, B string>")
        .where("body.A > body.B")
        .select("body.A", "body.B")
    )
    assert count_json_parses(result_df) == 1


def test_reading_staged_table_does_not_reparse_json(spark, sources, output_dir):
    bodies = [
        '{"EUR": "12.5", "SEGMENTS": [{"B": 1}]}',
        '{"EUR": [7]}',
        '{"EUR": 3} junk',
        None,
    ]
    documents = [dict(doc_id=str(n), body=body) for n, body in enumerate(bodies)]
    sources.land(PLANNING_DOCS, *documents, kind="forecast", forecast_type="rate")
    warehouse = store(
        spark, sources.path, output_dir, [forecast_segments], [PLANNING_DOCS]
    )
    from_raw_df = sources.evaluate(forecast_parameters)
    from_staged_df = warehouse.frame(forecast_parameters)
    assert (count_json_parses(from_raw_df), count_json_parses(from_staged_df)) == (1, 0)
    assert to_sorted_tuples(from_staged_df) == to_sorted_tuples(
        from_raw_df
    ) and to_sorted_tuples(from_raw_df, "eur")[0] == (12.5,)


def test_json_number_parses_numeric_strings(spark):
    cases = {
        "12": 12,
        " -1.5e2 ": -150,
        "n/a": None,
        "": None,
        "NaN": None,
        "Infinity": None,
        "30d": None,
        "true": None,
        "1e300": 1e300,
        "1e999": None,
    }
    assert apply_column_function(spark, json_number, list(cases)) == list(
        cases.values()
    )


def test_missing_volumes_do_not_shift_dates(spark):
    body = """[{"phase": " oil ", "series": [
        {"startDate": "2024-01-01", "volumes": [10, null, "8", "n/a", 6, true, "30d", false, [1], 2.5e1]},
        {"startDate": "soon", "volumes": [1]},
        {"startDate": "2024-01-01", "volumes": []}]}, {"phase": "gas"}]"""
    daily_df = explode_series(
        frame(spark, "id int, body string", (1, body), (2, body[:90])), "body", ["id"]
    )
    assert to_sorted_tuples(daily_df, "id", "phase", "volume_date", "volume") == [
        (1, "oil", "2024-01-01", 10),
        (1, "oil", "2024-01-03", 8),
        (1, "oil", "2024-01-05", 6),
        (1, "oil", "2024-01-10", 25),
    ]
