"""Decline curve forecast parameters, segments and uncertainty. EUR is estimated ultimate recovery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    datediff,
    get,
    lit,
    lower,
    posexplode_outer,
    struct,
    upper,
    when,
)

from pumpjack.functions.aggregates import max_where, join_distinct_sorted, sum_where
from pumpjack.functions.dates import age_in_days, day_of, parse_iso_date
from pumpjack.functions.identifiers import to_api_10
from pumpjack.functions.nulls import clean_text, is_true, or_zero, all_not_null
from pumpjack.functions.ratios import safe_divide
from pumpjack.functions.rules import band, classify, decode
from pumpjack.marts.wells.sources import PLANNING_WELLS
from pumpjack.operators.documents import json_number, parse_json
from pumpjack.operators.joins import lookup
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.plans.model import model
from pumpjack.sources.tables import PLANNING_DOCS

FORECASTS = PLANNING_DOCS.staged("forecast")

# Numeric fields often arrive as strings, so they are declared as strings and parsed with `json_number`.
FORECAST_SCHEMA = """struct<
    EUR string,
    SEGMENTS array<struct<
        SEGMENTTYPE string, B string, DINOMINAL string, QSTART string, QEND string, STARTDATE string, ENDDATE string
    >>,
    P10 struct<EUR string>, P50 struct<EUR string>, P90 struct<EUR string>
>"""

PHASES = ("oil", "gas", "water")
PERIODS_PER_YEAR = {"monthly": 12, "daily": 365}

# Bucket upper bounds for nominal decline, forecast age in days, and total EUR.
DECLINE_CLASSES = {0: "NONE", 0.2: "LOW", 0.5: "MEDIUM"}
AGE_CLASSES = {30: "RECENT", 90: "QUARTER_OLD", 365: "YEAR_OLD"}
EUR_CLASSES = {100_000: "MARGINAL", 500_000: "LOW_EUR", 1_000_000: "MEDIUM_EUR"}


def _annual_decline_pct(decline: Column, periods_per_year: Column | int) -> Column:
    return when(decline > 0, 100 * (1 - F.pow(1 - decline, periods_per_year)))


@model(FORECASTS, key=["doc_id"], shared=True)
def parsed_forecasts(documents: DataFrame) -> DataFrame:
    """Parse the JSON body of each forecast document.

    `rate_curve` is set only for rate forecasts, because a ratio forecast's values are relative to another phase.
    """
    curve = struct(
        json_number("body.EUR").alias("eur"),
        get("body.SEGMENTS", 0).alias("first_segment"),
    )
    parsed = parse_json(documents.drop("econ"), "body", FORECAST_SCHEMA)
    return parsed.withColumn("rate_curve", when(col("forecast_type") == "rate", curve))


@model(parsed_forecasts, key=["doc_id"])
def forecast_parameters(forecasts: DataFrame, *, as_of: date) -> DataFrame:
    """Extract each forecast's EUR and first segment, and classify it by decline type, decline rate and age."""
    segment = col("rate_curve.first_segment")
    parameters = {
        "eur": col("rate_curve.eur"),
        "b_factor": json_number(segment["B"]),
        "decline": json_number(segment["DINOMINAL"]),
        "initial_rate": json_number(segment["QSTART"]),
        "start_date": parse_iso_date(segment["STARTDATE"]),
    }
    b = col("b_factor")
    segment_type = clean_text(segment["SEGMENTTYPE"])
    arps_rules = [
        (b > 1, "Modified Hyperbolic"),
        (b == 1, "Harmonic"),
        (b > 0, "Hyperbolic"),
        (b == 0, "Exponential"),
    ]
    decline_types = {
        "arps": classify(arps_rules, segment_type),
        "arps_modified": "Modified Hyperbolic",
        "flat": "Flat Production",
    }
    return forecasts.withColumns(parameters).select(
        "doc_id",
        *parameters,
        decode(segment_type, decline_types, segment_type).alias("decline_type"),
        band("decline", DECLINE_CLASSES, "HIGH", missing="NONE").alias("decline_class"),
        band(
            age_in_days("run_at", as_of),
            AGE_CLASSES,
            "HISTORICAL",
            missing="HISTORICAL",
        ).alias("age_class"),
        (is_true("is_forecasted") & col("initial_rate").isNull()).alias(
            "is_missing_data"
        ),
    )


@model(parsed_forecasts, key=["doc_id", "segment_index"])
def forecast_segments(forecasts: DataFrame) -> DataFrame:
    """Explode forecasts to one row per decline segment, with a placeholder row for forecasts that have none."""
    segments = forecasts.select(
        "doc_id",
        json_number("body.EUR").alias("total_eur"),
        posexplode_outer("body.SEGMENTS").alias("position", "segment"),
    )
    typed_segments = segments.select(
        "doc_id",
        or_zero("position").alias("segment_index"),
        all_not_null("position").alias("has_segment"),
        clean_text("segment.SEGMENTTYPE").alias("segment_type"),
        "total_eur",
        json_number("segment.QSTART").alias("q_start"),
        json_number("segment.QEND").alias("q_end"),
        parse_iso_date("segment.STARTDATE").alias("start_date"),
        parse_iso_date("segment.ENDDATE").alias("end_date"),
        json_number("segment.DINOMINAL").alias("decline"),
    )
    rate_decline = col("q_start") - col("q_end")
    metrics = {
        "duration_days": datediff("end_date", "start_date"),
        "rate_decline": rate_decline,
        "decline_pct": safe_divide(100 * rate_decline, "q_start"),
        "annual_decline_pct": _annual_decline_pct(
            col("decline"), PERIODS_PER_YEAR["monthly"]
        ),
    }
    return typed_segments.withColumns(metrics).drop("decline")


@model(parsed_forecasts, key=["doc_id"])
def forecast_uncertainty(forecasts: DataFrame) -> DataFrame:
    """Compute the spread between the high (P10) and low (P90) cases of each probabilistic rate forecast."""
    has_cases = (
        all_not_null("body.P10") | all_not_null("body.P50") | all_not_null("body.P90")
    )
    cases = forecasts.where(
        col("is_forecasted") & (col("forecast_type") == "rate") & has_cases
    ).select(
        "doc_id",
        "frequency",
        "rate_curve.eur",
        json_number("rate_curve.first_segment.DINOMINAL").alias("decline"),
        *(
            json_number(f"body.{case}.EUR").alias(case)
            for case in ("P10", "P50", "P90")
        ),
    )
    high = col("P10")
    median = col("P50")
    low = col("P90")
    decline = col("decline")
    annual_decline_pct = _annual_decline_pct(
        decline, decode(lower("frequency"), PERIODS_PER_YEAR)
    )
    quality_rules = [
        ((high == median) & (median == low), "SUSPICIOUS_IDENTICAL_SCENARIOS"),
        (high < low, "INVERTED_PROBABILISTIC_ORDER"),
        (col("eur").isNull(), "MISSING_BEST_CASE"),
    ]
    return cases.select(
        "doc_id",
        (high - low).alias("eur_range"),
        safe_divide(100 * (high - low), median).alias("range_pct"),
        safe_divide(high, low).alias("p10_p90_ratio"),
        coalesce(median, "eur").alias("risked_eur"),
        coalesce(annual_decline_pct, 100 * decline).alias("annual_decline_pct"),
        classify(quality_rules, "OK").alias("quality_flag"),
    )


@model(parsed_forecasts, FORECASTS, key=["well_id"])
def forecast_summary(forecasts: DataFrame, documents: DataFrame) -> DataFrame:
    """Summarize each well's latest forecast per phase and count the forecast sets that include the well."""
    is_eligible = col("is_forecasted") & all_not_null("well_id", "phase")
    phase, eur = col("phase"), col("eur")
    eligible = forecasts.where(is_eligible).select(
        "doc_id",
        "well_id",
        "run_at",
        "rate_curve.eur",
        upper("phase").alias("phase"),
        upper("status").alias("status"),
        json_number("rate_curve.first_segment.QSTART").alias("initial_rate"),
    )
    latest = (
        get_first_per_key(eligible, ["well_id", "phase"], "run_at desc, doc_id desc")
        .groupBy("well_id")
        .agg(
            *(
                sum_where(phase == name.upper(), eur).alias(f"{name}_eur")
                for name in PHASES
            ),
            or_zero(F.sum(eur)).alias("total_eur"),
            max_where(phase == "OIL", "initial_rate").alias("oil_initial_rate"),
            join_distinct_sorted(concat(phase, lit(":"), "status")).alias(
                "phase_statuses"
            ),
            (count_if(col("status") != "APPROVED") == 0).alias("all_approved"),
        )
    )
    version_counts = (
        documents.where(is_eligible)
        .groupBy("well_id")
        .agg(
            count_distinct("run_id").alias("versions"),
            count_distinct(when(upper("status") == "APPROVED", col("run_id"))).alias(
                "approved_versions"
            ),
        )
    )
    return latest.withColumn(
        "eur_class", band("total_eur", EUR_CLASSES, "HIGH_EUR")
    ).join(version_counts, "well_id")


@model(parsed_forecasts, PLANNING_WELLS, key=["well_id", "project_id", "run_id"])
def forecast_by_phase(forecasts: DataFrame, wells: DataFrame) -> DataFrame:
    """Pivot each forecast set's EUR and run date by phase, for wells that still exist in the planning system."""
    normalized = forecasts.withColumns(
        {
            "phase": lower("phase"),
            "eur": json_number("body.EUR"),
            "date": day_of("run_at"),
        }
    )
    pivot_columns = {
        f"{phase}_{field}": max_where(col("phase") == phase, field)
        for field in ("eur", "date")
        for phase in PHASES
    }
    key_columns = ["well_id", "project_id", "run_id"]
    pivoted = normalized.groupBy(*key_columns).agg(
        *(value.alias(name) for name, value in pivot_columns.items())
    )
    matched = lookup(
        pivoted,
        wells,
        {"well_id": "record_id"},
        {"api_10": to_api_10("api_14")},
        required=True,
    )
    return matched.select(*key_columns, "api_10", *pivot_columns)
