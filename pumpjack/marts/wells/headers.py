"""Views of source-system well records: standardized values, user fields, report headers and owning companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    struct,
    substring_index,
    when,
)

from pumpjack.functions.attributes import latest_attribute
from pumpjack.functions.identifiers import extract_company_code
from pumpjack.functions.nulls import is_true, all_not_null
from pumpjack.functions.vocabulary import (
    TermOverrides,
    standard_configuration,
    standard_lift_method,
    standard_state,
    standard_status,
)
from pumpjack.marts.ledger.sources import COMPANIES
from pumpjack.marts.wells.sources import (
    ACCOUNTING_WELLS,
    ALL_RECORDS,
    DRILLING_WELLS,
    UNITS,
)
from pumpjack.operators.columns import add_changed_at
from pumpjack.operators.joins import LookupStep, drop_matching, lookup, chain_lookups
from pumpjack.operators.matching import apply_aliases, first_non_null_label
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.operators.reshape import union_all
from pumpjack.plans.model import model
from pumpjack.sources.seeds import read_seed, write_seed
from pumpjack.storage.scratch import Scratch

USER_FIELDS = {"search_key": "UF-SEARCH KEY", "field_name": "UF-PV FIELD"}

ALIAS_SCHEMA = "alias string, company_id bigint"
# Suffixes that follow the first word of a company name in manually entered data.
ALIAS_SUFFIXES = ("", " pet.")


@model(ALL_RECORDS, key=["record_id"])
def well_vocabularies(records: DataFrame, *, own_terms: TermOverrides) -> DataFrame:
    """Standardize the state, status, configuration and lift method of every well record."""
    return records.select(
        "record_id",
        standard_state("state").alias("state"),
        standard_status("status", own_terms).alias("status"),
        standard_configuration("configuration", own_terms).alias("configuration"),
        standard_lift_method("lift_method", own_terms).alias("lift_method"),
    )


@model(ACCOUNTING_WELLS, key=["record_id"])
def well_user_fields(wells: DataFrame) -> DataFrame:
    """Pivot user-defined accounting attributes into columns, keeping the latest value of each."""
    fields = [
        latest_attribute("user_fields", name).alias(column)
        for column, name in USER_FIELDS.items()
    ]
    return wells.select("record_id", *fields)


@model(UNITS, ACCOUNTING_WELLS, DRILLING_WELLS, key=["header_id"])
def well_header(
    units: DataFrame, accounting: DataFrame, drilling: DataFrame
) -> DataFrame:
    """Build one report header per unit, plus one per accounting well whose cost centre matches no unit.

    "external out" units (volumes leaving the network) are excluded from the output but included in the
    anti-join, so their cost centres do not reappear as accounting-only wells.
    """
    accounting_records = accounting.select(
        "well_code",
        struct("record_id", "well_name", "is_operated", "synced_at").alias("booked"),
    )
    latest_accounting = get_first_per_key(
        accounting_records,
        ["well_code"],
        "booked.synced_at desc, booked.record_id desc",
    )
    enriched_units = chain_lookups(
        units.where(~is_true(col("record_type") == "external out")),
        LookupStep(latest_accounting, "well_code"),
        LookupStep(
            drilling,
            {"drilling_id": "record_id"},
            {"drilled": struct("well_name", "spud_date", "synced_at")},
        ),
    )
    accounting_only = drop_matching(
        accounting_records, units.select("well_code").distinct(), "well_code"
    )
    headers = add_changed_at(
        union_all([enriched_units, accounting_only]),
        "synced_at",
        "booked.synced_at",
        "drilled.synced_at",
    )
    return headers.select(
        coalesce("record_id", "booked.record_id").alias("header_id"),
        col("booked.record_id").alias("accounting_id"),
        "well_code",
        coalesce("well_name", "booked.well_name").alias("property_name"),
        coalesce("drilled.well_name", "booked.well_name").alias("well_name"),
        coalesce("is_operated", "booked.is_operated").alias("is_operated"),
        "drilled.spud_date",
        concat(extract_company_code("well_code"), lit("-"), "well_code").alias(
            "asset_well_key"
        ),
        "changed_at",
    )


@model(COMPANIES, key=["alias", "company_id"])
def company_aliases(
    companies: DataFrame, *, company_alias_file: str | None
) -> DataFrame:
    """Read the company alias seed, first generating it from company names if no file is configured."""
    spark = companies.sparkSession
    if company_alias_file is None:
        first_word = substring_index(lower("name"), " ", 1)
        alias = explode(
            array(*(concat(first_word, lit(suffix)) for suffix in ALIAS_SUFFIXES))
        )
        aliases = companies.where(all_not_null("name")).select(
            alias.alias("alias"), col("master_id").alias("company_id")
        )
        company_alias_file = Scratch(spark).new_path()
        write_seed(aliases, company_alias_file)
    return read_seed(spark, company_alias_file, ALIAS_SCHEMA)


@model(UNITS, COMPANIES, company_aliases, key=["unit_id"])
def asset_companies(
    units: DataFrame, companies: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Resolve each unit's owning company by cost centre, then by name alias, falling back to the raw name."""
    master_ids_by_code = companies.groupBy("code").agg(
        F.min("master_id").alias("by_master")
    )
    units = lookup(
        units.withColumn("code", extract_company_code("well_code")),
        master_ids_by_code,
        "code",
    )
    units = apply_aliases(
        units, "asset_company", aliases, standard="company_id", into="by_alias"
    )
    units_with_company = lookup(
        units.withColumn("master_id", coalesce("by_master", "by_alias")),
        companies,
        "master_id",
        {"company_code": "code", "master_name": "name"},
    )
    return units_with_company.select(
        col("record_id").alias("unit_id"),
        first_non_null_label(
            {"master": "by_master", "alias": "by_alias"}, "none"
        ).alias("matched_by"),
        "company_code",
        when(all_not_null("master_id"), col("master_name"))
        .otherwise(col("asset_company"))
        .alias("company_name"),
        concat("company_code", lit(": "), "master_name").alias("company_label"),
    )


@model(asset_companies, key=["company_label"])
def company_labels(units: DataFrame) -> DataFrame:
    """Return the distinct labels of companies that own a unit, for use in report filters."""
    return units.select("company_label").dropna().distinct()
