"""Metrics, classifications and data quality scores for peer operators' wells, production and materials."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, when, year

from pumpjack.functions.identifiers import to_api_10, leading_number
from pumpjack.functions.nulls import all_not_null
from pumpjack.functions.ratios import safe_divide, positive_ratio
from pumpjack.functions.rules import band, classify_by_keywords, quality_score
from pumpjack.functions.units import POUNDS_PER_SHORT_TON
from pumpjack.marts.wells.sources import THIRD_PARTY_WELLS
from pumpjack.operators.joins import lookup
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.plans.model import model
from pumpjack.sources.tables import OUTSIDE_RECORDS

PEER_MONTHS = OUTSIDE_RECORDS.staged("peer_month")
PEER_MATERIALS = OUTSIDE_RECORDS.staged("peer_material")

# Size class labels, keyed by upper bound.
LATERAL_CLASSES_FT = {
    0: "Vertical",
    3000: "Short Lateral",
    7500: "Medium Lateral",
    12000: "Long Lateral",
}
DEPTH_CLASSES_FT = {500: "Shallow", 2000: "Medium", 5000: "Deep"}
MASS_CLASSES_LB = {
    0: "Zero Mass",
    100: "Low Mass",
    1000: "Medium Mass",
    10000: "High Mass",
}
FIRST_YEAR_CLASSES_BBL = {
    0: "No First Year Oil",
    25_000: "Low First Year",
    75_000: "Medium First Year",
    150_000: "High First Year",
}

CASING_TYPES = ["Surface", "Intermediate", "Production", "Liner", "Conductor"]
# Keywords in a consumable's name that identify its purpose.
CONSUMABLE_PURPOSES = {
    "Friction Reduction": ["friction"],
    "Viscosity Control": ["viscosit"],
    "Biocide": ["biocide"],
    "Scale Control": ["scale"],
    "Corrosion Control": ["corrosion"],
    "Proppant": ["proppant", "sand"],
    "Flowback Aid": ["flowback"],
}

# Points deducted from a record's quality score for each data quality issue.
WELL_PENALTIES = {
    "api_14 is null": 15,
    "latitude is null or longitude is null": 10,
    "operator_name is null": 10,
    "completion_date is null": 15,
    "lateral_ft < 0": 20,
    "completion_date < spud_date or datediff(completion_date, spud_date) > 1000": 10,
    "cumulative_boe < 0": 20,
}
MONTH_PENALTIES = {
    "api_14 is null": 15,
    "month is null": 20,
    "producing_days is null or producing_days <= 0": 15,
    "producing_days > 31": 10,
    "gas_mcf < 0 or liquids_bbl < 0": 15,
}


def _classify_size(
    column: str, upper_bounds: dict[int, str], overflow_label: str
) -> Column:
    return when(col(column) < 0, "Other").otherwise(
        band(column, upper_bounds, overflow_label, missing="Unknown")
    )


def _classify_type_name(keywords: dict[str, list[str]]) -> Column:
    return when(
        all_not_null("type_name"), classify_by_keywords("type_name", keywords, "Other")
    ).otherwise("Unknown")


@model(THIRD_PARTY_WELLS, key=["record_id"])
def benchmark_wells(wells: DataFrame, *, as_of: date) -> DataFrame:
    """Compute drilling time, vintage, completion intensity and size class for each third-party well."""
    return wells.select(
        "record_id",
        datediff("completion_date", "spud_date").alias("drilling_days"),
        (as_of.year - year("completion_date")).alias("vintage_years"),
        positive_ratio("lateral_ft", "stages").alias("ft_per_stage"),
        positive_ratio("first_year_oil_bbl", "lateral_ft").alias("oil_per_ft"),
        _classify_size("lateral_ft", LATERAL_CLASSES_FT, "Extended Lateral").alias(
            "lateral_class"
        ),
        quality_score(WELL_PENALTIES).alias("quality_score"),
    )


@model(PEER_MONTHS, key=["record_id"])
def benchmark_production(months: DataFrame) -> DataFrame:
    """Compute rates per producing day and fluid ratios for each reported month."""
    liquids = col("liquids_bbl")
    water = col("water_bbl")
    days = col("producing_days")
    return months.select(
        "record_id",
        to_api_10("api_14").alias("api_10"),
        col("month").alias("production_month"),
        positive_ratio(liquids, days).alias("liquids_per_day"),
        positive_ratio("gas_mcf", days).alias("gas_per_day"),
        positive_ratio("gas_mcf", liquids).alias("gas_mcf_per_bbl"),
        when(liquids > 0, positive_ratio(water, liquids + water)).alias("water_cut"),
        positive_ratio("flared_mcf", "gas_mcf").alias("flared_share"),
        quality_score(MONTH_PENALTIES).alias("quality_score"),
    )


@model(PEER_MATERIALS, key=["record_id"])
def benchmark_materials(materials: DataFrame) -> DataFrame:
    """Compute size, cement usage, mass and classifications for each casing string or consumable."""
    return materials.select(
        "record_id",
        leading_number("size_text").alias("size_in"),
        (col("depth_ft") - col("cement_top_ft")).alias("cement_column_ft"),
        safe_divide("sacks", "depth_ft").alias("sacks_per_ft"),
        positive_ratio("mass_lb", lit(POUNDS_PER_SHORT_TON)).alias("short_tons"),
        _classify_type_name({name: [name] for name in CASING_TYPES}).alias(
            "type_class"
        ),
        band("depth_ft", DEPTH_CLASSES_FT, "Very Deep", missing="Unknown").alias(
            "depth_class"
        ),
    )


@model(PEER_MATERIALS, THIRD_PARTY_WELLS, key=["api_14", "purpose"])
def benchmark_consumables(materials: DataFrame, wells: DataFrame) -> DataFrame:
    """Aggregate consumable mass by third-party well and purpose, adding mass per lateral foot and first-year oil class."""
    consumable_totals = (
        materials.where(all_not_null("api_14", "mass_lb"))
        .groupBy("api_14", _classify_type_name(CONSUMABLE_PURPOSES).alias("purpose"))
        .agg(count("*").alias("line_items"), F.sum("mass_lb").alias("mass_lb"))
    )
    scored_wells = wells.withColumn("quality_score", quality_score(WELL_PENALTIES))
    deduplicated_wells = get_first_per_key(
        scored_wells, ["api_14"], "quality_score desc, record_id desc"
    )
    return lookup(
        consumable_totals,
        deduplicated_wells,
        "api_14",
        ["lateral_ft", "first_year_oil_bbl"],
    ).select(
        *consumable_totals.columns,
        _classify_size("mass_lb", MASS_CLASSES_LB, "Very High Mass").alias(
            "mass_class"
        ),
        positive_ratio("mass_lb", "lateral_ft").alias("lb_per_ft"),
        _classify_size(
            "first_year_oil_bbl", FIRST_YEAR_CLASSES_BBL, "Very High First Year"
        ).alias("first_year_class"),
    )
