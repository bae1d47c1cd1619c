"""Gas plant shrink (residue gas per unit of inlet gas) and natural gas liquids (NGL) yield."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, datediff

from pumpjack.functions.aggregates import weighted_mean
from pumpjack.functions.dates import is_in_effect, month_of
from pumpjack.functions.nulls import or_zero, all_not_null, total
from pumpjack.functions.ratios import safe_divide
from pumpjack.functions.units import GALLONS_PER_BBL
from pumpjack.operators.checks import WARN, in_range
from pumpjack.operators.joins import lookup
from pumpjack.operators.reshape import explode_labelled_rows
from pumpjack.plans.model import model
from pumpjack.sources.tables import OUTSIDE_RECORDS

STATEMENTS = OUTSIDE_RECORDS.staged("gas_statement")
CONTRACTS = OUTSIDE_RECORDS.staged("gas_contract")

MEASUREMENT_BASES = ("allocated", "settled")
COMPONENTS = ("c2", "c3", "ic4", "nc4", "c5_plus", "condensate")
STATEMENT_CONTEXT_COLUMNS = [
    "contract_id",
    "meter_number",
    "production_date",
    "inlet_mcf",
]


def _net_proceeds() -> Column:
    return or_zero("net_value") - or_zero("fees") - or_zero("taxes")


@model(STATEMENTS, CONTRACTS, key=["record_id", "basis"], shared=True)
def statement_yields(statements: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute shrink and yields for statements with positive inlet gas, one row per basis (allocated and settled)."""
    columns_by_basis = {
        basis: {"residue_mcf": f"{basis}_residue_mcf", "gallons": f"{basis}_gallons"}
        for basis in MEASUREMENT_BASES
    }
    enriched = lookup(
        statements.where("inlet_mcf > 0"),
        contracts,
        {"contract_id": "record_id"},
        ["business_unit"],
    )
    shrink_factor = safe_divide("residue_mcf", "inlet_mcf")
    ngl_bbl = (
        total(*(f"gallons.{component}" for component in COMPONENTS)) / GALLONS_PER_BBL
    )
    return enriched.select(
        "*", explode_labelled_rows("basis", columns_by_basis)
    ).select(
        "record_id",
        "basis",
        "business_unit",
        *STATEMENT_CONTEXT_COLUMNS,
        shrink_factor.alias("shrink_factor"),
        (1 - shrink_factor).alias("shrink_loss"),
        *(
            safe_divide(col(f"gallons.{name}") / GALLONS_PER_BBL, "inlet_mcf").alias(
                f"{name}_yield"
            )
            for name in COMPONENTS
        ),
        ngl_bbl.alias("ngl_bbl"),
        safe_divide(ngl_bbl, "inlet_mcf").alias("total_yield"),
        (1000 * safe_divide(ngl_bbl, "inlet_mcf")).alias("total_yield_per_mmcf"),
        _net_proceeds().alias("net_proceeds"),
    )


@model(statement_yields, key=["record_id", "basis"])
def shrink_and_yield(yields: DataFrame) -> DataFrame:
    """Return shrink, component yields in barrels per mcf, and net proceeds for each statement and basis."""
    return yields.drop(*STATEMENT_CONTEXT_COLUMNS)


@model(
    statement_yields,
    key=["business_unit", "production_month", "basis"],
    checks=[in_range("weighted_shrink", 0, 1, WARN)],
)
def shrink_yield_monthly(yields: DataFrame) -> DataFrame:
    """Average shrink and yield by business unit, month and basis, both weighted by inlet gas and unweighted."""
    return (
        yields.where(all_not_null("business_unit"))
        .groupBy(
            "business_unit",
            month_of("production_date").alias("production_month"),
            "basis",
        )
        .agg(
            count_distinct("contract_id").alias("contracts"),
            count_distinct("meter_number").alias("meters"),
            F.sum("inlet_mcf").alias("inlet_mcf"),
            F.sum("ngl_bbl").alias("ngl_bbl"),
            weighted_mean("shrink_factor", "inlet_mcf").alias("weighted_shrink"),
            weighted_mean("total_yield", "inlet_mcf").alias("weighted_yield"),
            avg("shrink_factor").alias("mean_shrink"),
            avg("total_yield").alias("mean_yield"),
        )
    )


@model(CONTRACTS, STATEMENTS, key=["contract_id"])
def gas_contracts(
    contracts: DataFrame, statements: DataFrame, *, as_of: date
) -> DataFrame:
    """Return each contract with its term, whether it is in effect on `as_of`, and its statement totals."""
    statement_totals = statements.groupBy("contract_id").agg(
        count("*").alias("statements"),
        F.max("production_date").alias("last_production_date"),
        F.sum("inlet_mcf").alias("inlet_mcf"),
        F.sum(_net_proceeds()).alias("net_proceeds"),
    )
    contract_terms = contracts.select(
        col("record_id").alias("contract_id"),
        "business_unit",
        "start_date",
        "end_date",
        datediff("end_date", "start_date").alias("term_days"),
        is_in_effect("start_date", "end_date", as_of).alias("is_in_force"),
    )
    return contract_terms.join(statement_totals, "contract_id", "left").fillna(
        {"statements": 0}
    )
