"""Economic run models, built from one-liners (per-well run summaries) and their monthly detail records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_distinct,
    greatest,
    lit,
    try_divide,
    when,
)

from pumpjack.functions.dates import date_literal
from pumpjack.functions.nulls import is_true, or_zero, all_not_null, total
from pumpjack.functions.ratios import safe_divide, percent_change
from pumpjack.operators.checks import not_null
from pumpjack.operators.documents import json_number, parse_json
from pumpjack.operators.joins import lookup
from pumpjack.operators.reshape import unpivot_metrics
from pumpjack.plans.model import Incremental, Origin, model
from pumpjack.sources.tables import PLANNING_DOCS
from pumpjack.storage.layout import Layout

ONE_LINERS = PLANNING_DOCS.staged("one_liner")
ECON_MONTHS = PLANNING_DOCS.staged("econ_month")

# Maps each summary metric to its JSON key in the one-liner body. Baseline keys are prefixed with `reference_`.
RESULT_KEYS = {
    "after_tax_npv": "after_tax_npv_10.0",
    "before_tax_npv": "before_tax_npv_10.0",
    "irr": "irr",
    "capex": "capex",
}
BODY_KEYS = {
    **RESULT_KEYS,
    **{f"baseline_{name}": f"reference_{key}" for name, key in RESULT_KEYS.items()},
    "gas_btu": "shrunk_gas_btu",
}
ONE_LINER_SCHEMA = (
    "struct<" + ", ".join(f"`{key}` string" for key in BODY_KEYS.values()) + ">"
)

METRIC_CATEGORIES = {
    "volume": ["gross_boe", "net_gas_mcf"],
    "interest": ["wi_oil", "wi_gas"],
    "revenue": ["oil_revenue", "gas_revenue", "ngl_revenue", "condensate_revenue"],
    "expense": [
        "oil_expense",
        "oil_processing",
        "gas_expense",
        "ngl_expense",
        "condensate_expense",
        "water_disposal",
        "fixed_total",
    ],
    "tax": ["ad_valorem_tax", "severance_tax", "condensate_severance"],
    "capital": ["capex"],
}
# Costs deducted from both operating income and cash flow.
COMMON_COSTS = [
    "gas_expense",
    "oil_processing",
    "water_disposal",
    "ad_valorem_tax",
    "severance_tax",
]
# The only columns that `economics_as_first_loaded` updates when a month is re-extracted.
RUN_TIMESTAMP_COLUMNS = ("run_at", "synced_at")


def _net_amount(income_columns: list[str], cost_columns: list[str]) -> Column:
    """Subtract total costs from total income. Nulls propagate, because a partial total would be misleading."""
    return sum(map(col, income_columns)) - sum(map(col, cost_columns))


@model(ONE_LINERS, key=["doc_id"], origin=Origin(ONE_LINERS), shared=True)
def run_results(one_liners: DataFrame) -> DataFrame:
    """Parse the summary and baseline metrics of each well's economic run."""
    metrics = [
        json_number(col("body")[key]).alias(name) for name, key in BODY_KEYS.items()
    ]
    return parse_json(one_liners, "body", ONE_LINER_SCHEMA).select(
        "doc_id", "well_id", "run_id", "run_name", *metrics
    )


@model(ECON_MONTHS, key=["doc_id"])
def run_months(documents: DataFrame) -> DataFrame:
    """Flatten the `econ` struct of each monthly record into columns."""
    return documents.select(
        "doc_id", "parent_id", "synced_at", "econ.*"
    ).withColumnRenamed("month", "econ_month")


@model(
    run_months,
    run_results,
    key=["doc_id"],
    checks=[not_null("doc_id")],
    layout=Layout(
        period_of="econ_month", cluster_by=["econ_month", "run_id", "well_id"]
    ),
    incremental=Incremental(ECON_MONTHS, lookups={run_results: ["parent_id"]}),
)
def economics_monthly(months: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute well counts, net revenues, operating income and cash flow per run and month.

    Operating income is based on net revenues and deducts only the itemised fixed costs. Cash flow is
    based on gross revenues and deducts all fixed costs and capex.
    """
    is_producing = is_true(col("gross_boe") > 0)
    working_interest = when(
        all_not_null("wi_oil", "wi_gas"), greatest("wi_oil", "wi_gas") / 100
    )
    subtotals = {
        "net_oil_revenue": _net_amount(
            ["oil_revenue", "oil_processing", "condensate_revenue"],
            ["oil_expense", "condensate_expense", "condensate_severance"],
        ),
        "net_ngl_revenue": _net_amount(["ngl_revenue"], ["ngl_expense"]),
        "itemised_fixed": or_zero(
            aggregate("fixed_items", lit(0.0), lambda acc, item: acc + or_zero(item))
        ),
    }
    income = _net_amount(
        ["net_oil_revenue", "gas_revenue", "net_ngl_revenue"],
        [*COMMON_COSTS, "itemised_fixed"],
    )
    cash_flow = _net_amount(
        ["oil_revenue", "gas_revenue", "ngl_revenue"],
        [*COMMON_COSTS, "fixed_total", "condensate_severance", "capex"],
    )
    joined = lookup(
        months,
        runs,
        {"parent_id": "doc_id"},
        ["well_id", "run_id", "gas_btu"],
        required=True,
    )
    return joined.withColumns(subtotals).select(
        "doc_id",
        "well_id",
        "run_id",
        "econ_month",
        is_producing.cast("int").alias("gross_wells"),
        when(is_producing, working_interest).otherwise(0.0).alias("net_wells"),
        (col("net_gas_mcf") * col("gas_btu") / 1000).alias("net_gas_mmbtu"),
        "net_oil_revenue",
        "net_ngl_revenue",
        income.alias("operating_income"),
        cash_flow.alias("cash_flow"),
    )


@model(
    run_months,
    ONE_LINERS,
    key=["doc_id"],
    checks=[not_null("doc_id")],
    layout=Layout(period_of="econ_month", cluster_by=["econ_month", "well_id"]),
    incremental=Incremental(
        ECON_MONTHS, lookups={ONE_LINERS: []}, update_columns=RUN_TIMESTAMP_COLUMNS
    ),
)
def economics_as_first_loaded(months: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep each month's metrics as first loaded, with the timestamps of its latest extraction."""
    return lookup(months, runs, {"parent_id": "doc_id"}, ["well_id", "run_at"]).select(
        "doc_id",
        "well_id",
        "econ_month",
        "gross_boe",
        "oil_revenue",
        "gas_revenue",
        "capex",
        *RUN_TIMESTAMP_COLUMNS,
    )


@model(run_results, key=["doc_id"])
def economics_variance(runs: DataFrame) -> DataFrame:
    """Compute the percent change in each run's NPV, IRR and capex relative to its baseline."""
    changes = [
        percent_change(col(name), col(f"baseline_{name}")).alias(f"{name}_pct")
        for name in RESULT_KEYS
    ]
    return runs.select("doc_id", "well_id", "run_name", *changes)


@model(run_months, ONE_LINERS, key=["doc_id"])
def capital_efficiency(months: DataFrame, runs: DataFrame, *, as_of: date) -> DataFrame:
    """Compute the revenue-to-capex ratio and capex per BOE for each run and month."""
    run_columns = ["project_id", "run_name", "well_id"]
    revenue = total(*METRIC_CATEGORIES["revenue"])
    return lookup(months, runs, {"parent_id": "doc_id"}, run_columns).select(
        "doc_id",
        *run_columns,
        "econ_month",
        revenue.alias("total_revenue"),
        try_divide(revenue, "capex").alias("revenue_to_capex"),
        safe_divide("capex", "gross_boe").alias("capex_per_boe"),
        is_true(col("econ_month") < date_literal(as_of)).alias("is_past"),
    )


@model(run_months, key=["doc_id", "metric"])
def economics_long(months: DataFrame) -> DataFrame:
    """Unpivot monthly economics to one row per metric for reporting tools."""
    unpivoted = unpivot_metrics(months, ["doc_id", "econ_month"], METRIC_CATEGORIES)
    return unpivoted.select("doc_id", "metric", "category", "econ_month", "value")


@model(run_months, ONE_LINERS, key=["project_id", "run_id", "econ_month"])
def economics_history(months: DataFrame, runs: DataFrame, *, as_of: date) -> DataFrame:
    """Aggregate each run's projections across its wells, for months that start before `as_of`."""
    past_months = months.where(col("econ_month") < date_literal(as_of))
    return (
        lookup(
            past_months,
            runs,
            {"parent_id": "doc_id"},
            ["project_id", "run_id", "run_name", "well_id"],
            required=True,
        )
        .groupBy("project_id", "run_id", "econ_month")
        .agg(
            F.max("run_name").alias("run_name"),
            count_distinct("well_id").alias("wells"),
            F.sum("gross_boe").alias("gross_boe"),
            F.sum(total(*METRIC_CATEGORIES["revenue"])).alias("total_revenue"),
            F.sum("capex").alias("capex"),
        )
    )
