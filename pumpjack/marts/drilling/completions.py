"""Fracturing treatment and downhole equipment models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    lower,
    max_by,
    struct,
    try_divide,
    when,
)

from pumpjack.functions.aggregates import sum_where
from pumpjack.functions.dates import day_of
from pumpjack.functions.nulls import is_true, or_zero, all_not_null
from pumpjack.functions.rules import classify, classify_by_keywords, contains_any
from pumpjack.marts.drilling.jobs import JOB_FOREIGN_KEY
from pumpjack.marts.wells.golden import WELL_EXISTS, drilling_eids
from pumpjack.operators.columns import convert_units
from pumpjack.operators.joins import lookup
from pumpjack.operators.matching import first_non_null_label
from pumpjack.plans.model import model
from pumpjack.sources.tables import DRILLING_RECORDS

TREATMENT_MEASURES = {
    "proppant_lb": ("mass_kg", "lb"),
    "fluid_bbl": ("volume_m3", "bbl"),
    "treated_ft": ("depth_m", "ft"),
}

STRING_COUNTS = {
    "tubing_in_hole": "tubing",
    "rods_in_hole": "rod",
    "casing_in_hole": "casing",
}

# Keywords used to infer the lift type from a setting's method code and from its free-text objective.
LIFT_BY_METHOD = {
    "Rod Pump": ["rodpump"],
    "ESP": ["esp"],
    "Gas Lift": ["gaslift"],
    "Plunger": ["plunger"],
    "Flowing": ["flow"],
}
LIFT_BY_OBJECTIVE = {
    "ESP": ["esp"],
    "Gas Lift": ["gas lift", "gaslift"],
    "Plunger": ["plunger"],
    "Rod Pump": ["rod"],
    "Flowing": ["flow"],
}


def _is_actual() -> Column:
    """Return true when the status is "actual" or null, and false for any other status, such as "proposed"."""
    return ~is_true(lower("status") != "actual")


@model(DRILLING_RECORDS.staged("stimulation"), key=["idrec"])
def pumped_treatments(treatments: DataFrame) -> DataFrame:
    """Filter to treatments that were actually pumped and convert their measures to oilfield units."""
    return convert_units(treatments.where(_is_actual()), TREATMENT_MEASURES).select(
        "idrec",
        "well_id",
        "job_id",
        col("category").alias("stimulation_type"),
        day_of("started_at").alias("start_date"),
        col("quantity").alias("stages"),
        *TREATMENT_MEASURES,
        "cost",
    )


@model(
    pumped_treatments,
    drilling_eids,
    key=["idrec"],
    checks=[JOB_FOREIGN_KEY, WELL_EXISTS],
)
def stimulations(treatments: DataFrame, wells: DataFrame) -> DataFrame:
    """Build the treatment fact table. Legacy treatments entered without a job are flagged rather than dropped."""
    return lookup(treatments, wells, "well_id").select(
        "idrec",
        "job_id",
        "eid",
        "stimulation_type",
        all_not_null("job_id").alias("has_job"),
        "start_date",
        "stages",
        *TREATMENT_MEASURES,
        "cost",
    )


@model(stimulations, key=["eid"])
def completion_summary(treatments: DataFrame) -> DataFrame:
    """Aggregate treatments per golden well."""
    sums = [F.sum(name).alias(name) for name in ["stages", *TREATMENT_MEASURES]]
    totals = (
        treatments.where(all_not_null("eid"))
        .groupBy("eid")
        .agg(count_distinct("job_id").alias("job_count"), *sums)
    )
    return totals.withColumn("proppant_per_ft", try_divide("proppant_lb", "treated_ft"))


@model(
    drilling_eids,
    DRILLING_RECORDS.staged(*STRING_COUNTS.values(), "perforation", "setting"),
    key=["eid"],
)
def well_equipment(wells: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize downhole equipment per well and infer lift type from method, then equipment, then objective."""

    def is_actual_record(kind: str) -> Column:
        return (col("kind") == kind) & _is_actual()

    is_setting = (col("kind") == "setting") & (
        all_not_null("category") | all_not_null("remark")
    )
    recency_key = struct(col("ended_at").isNull(), "ended_at", "started_at", "idrec")
    equipment = records.groupBy("well_id").agg(
        *(
            count_if(is_actual_record(kind) & col("ended_at").isNull()).alias(name)
            for name, kind in STRING_COUNTS.items()
        ),
        sum_where(is_actual_record("perforation"), "quantity").alias("shots"),
        bool_or(is_actual_record("tubing") & contains_any("remark", "esp")).alias(
            "has_esp"
        ),
        max_by(struct("category", "remark"), when(is_setting, recency_key)).alias(
            "setting"
        ),
    )
    equipment_rules = [
        (col("rods_in_hole") > 0, "Rod Pump"),
        (col("has_esp"), "ESP"),
        (col("tubing_in_hole") > 0, "Non-Rod (Flowing/Other)"),
    ]
    lift_by_source = {
        "method": classify_by_keywords("setting.category", LIFT_BY_METHOD),
        "equipment": classify(equipment_rules),
        "objective": classify_by_keywords("setting.remark", LIFT_BY_OBJECTIVE),
    }
    return wells.join(equipment, "well_id", "left").select(
        "eid",
        *(or_zero(name).alias(name) for name in [*STRING_COUNTS, "shots"]),
        coalesce(*lift_by_source.values(), lit("Unknown")).alias("lift_type"),
        first_non_null_label(lift_by_source, "none").alias("lift_source"),
    )
