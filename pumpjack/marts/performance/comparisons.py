"""Reconciliations and variance reports across source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct

from pumpjack.functions.dates import month_of
from pumpjack.functions.identifiers import eid_of
from pumpjack.functions.nulls import is_true, or_zero, all_not_null
from pumpjack.functions.ratios import safe_divide
from pumpjack.functions.rules import classify
from pumpjack.marts.drilling.activity import drilling_costs
from pumpjack.marts.ledger.accounts import CAPITAL, chart_of_accounts
from pumpjack.marts.ledger.details import cost_centres
from pumpjack.marts.ledger.dimensions import afe_charges
from pumpjack.marts.ledger.sources import AFES, LEDGER, LEDGER_TOTAL_TYPE
from pumpjack.marts.planning.series import FORECAST_SET, daily_forecast
from pumpjack.marts.production.volumes import production_daily
from pumpjack.marts.wells.sources import PLANNING_WELLS
from pumpjack.operators.joins import keep_matching, lookup
from pumpjack.operators.reshape import union_all
from pumpjack.plans.model import model
from pumpjack.sources.tables import DRILLING_RECORDS

# Budgets are floating-point values, so allow half a cent before flagging an overrun.
OVERRUN_TOLERANCE = 0.005


@model(
    drilling_costs, LEDGER, chart_of_accounts, cost_centres, key=["eid", "cost_month"]
)
def capital_reconciliation(
    costs: DataFrame, lines: DataFrame, accounts: DataFrame, wells: DataFrame
) -> DataFrame:
    """Reconcile field cost estimates with capital booked in the ledger, by well and month."""
    estimated_costs = costs.select(
        "eid",
        month_of("report_date").alias("cost_month"),
        or_zero("cost").alias("estimated"),
    )
    booked_capital = (
        keep_matching(
            lines.where("is_posted"),
            accounts.where(col("category") == CAPITAL),
            "account_id",
        )
        .groupBy("well_id", month_of("journal_date").alias("cost_month"))
        .agg(F.sum(or_zero("gross_value")).alias("booked"))
    )
    monthly_totals = (
        union_all(
            [
                estimated_costs,
                lookup(
                    booked_capital, wells, {"well_id": "id"}, {"eid": eid_of("code")}
                ),
            ]
        )
        .where(all_not_null("eid", "cost_month"))
        .groupBy("eid", "cost_month")
        .agg(F.sum("estimated").alias("estimated"), F.sum("booked").alias("booked"))
    )
    match_status_rules = [
        (col("booked").isNull(), "field_only"),
        (col("estimated").isNull(), "ledger_only"),
    ]
    return monthly_totals.select(
        "eid",
        "cost_month",
        or_zero("estimated").alias("field_estimate"),
        or_zero("booked").cast(LEDGER_TOTAL_TYPE).alias("booked_capital"),
        F.round(or_zero("booked").cast("double") - or_zero("estimated"), 2).alias(
            "difference"
        ),
        classify(match_status_rules, "both").alias("side"),
    )


@model(
    daily_forecast,
    PLANNING_WELLS,
    production_daily,
    key=[*FORECAST_SET, "production_month"],
)
def forecast_versus_actual(
    forecast: DataFrame, wells: DataFrame, produced: DataFrame
) -> DataFrame:
    """Compare forecast and actual volumes by month, using only days present in both."""
    daily_actuals = produced.groupBy("eid", "production_date").agg(
        F.sum("gross_boe").alias("actual_boe")
    )
    # Force a sort-merge join: Spark estimates the exploded series' size from its few source documents and could broadcast it.
    forecast_with_eid = lookup(forecast, wells, {"well_id": "record_id"}, ["eid"]).hint(
        "merge"
    )
    return (
        lookup(
            forecast_with_eid,
            daily_actuals,
            {"eid": "eid", "volume_date": "production_date"},
            required=True,
        )
        .groupBy(
            *FORECAST_SET, month_of("volume_date").alias("production_month"), "eid"
        )
        .agg(
            count("*").alias("compared_days"),
            F.sum("boe").alias("forecast_boe"),
            F.sum("actual_boe").alias("actual_boe"),
        )
        .withColumn("attainment", safe_divide("actual_boe", "forecast_boe"))
    )


@model(
    afe_charges,
    AFES,
    DRILLING_RECORDS.staged("budget"),
    key=["afe_code", "journal_month"],
)
def cost_versus_budget(
    charges: DataFrame, afes: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Compare monthly ledger costs for each authorization for expenditure (AFE) with its drilling job budgets.

    The AFE code is the only join key between the two systems, so master records with the same code are combined.
    Undated lines are grouped under a null month, which comes last in the running total. A budgeted code with no
    booked costs gets a single row, also with a null month.
    """
    journal_month = month_of("journal_date").alias("journal_month")
    booked_by_id = charges.groupBy("afe_id", journal_month).agg(
        F.sum("gross_value").alias("booked")
    )
    with_afe_code = lookup(
        booked_by_id, afes, {"afe_id": "master_id"}, {"afe_code": "code"}
    ).where(all_not_null("afe_code"))
    booked_by_code = with_afe_code.groupBy("afe_code", "journal_month").agg(
        F.sum("booked").alias("booked")
    )
    budget_totals = (
        budgets.where(all_not_null("name"))
        .groupBy(col("name").alias("afe_code"))
        .agg(
            count_distinct("job_id").alias("jobs"),
            F.sum("budget").alias("budget"),
            F.sum("cost").alias("field_estimate"),
        )
    )

    cumulative_window = Window.partitionBy("afe_code").orderBy(
        asc_nulls_last("journal_month")
    )
    monthly_costs = booked_by_code.join(budget_totals, "afe_code", "full").withColumn(
        "booked", or_zero("booked").cast(LEDGER_TOTAL_TYPE)
    )
    booked_to_date = col("booked_to_date").cast("double")
    return monthly_costs.withColumn(
        "booked_to_date", F.sum("booked").over(cumulative_window)
    ).select(
        "afe_code",
        "journal_month",
        "booked",
        "booked_to_date",
        or_zero("jobs").alias("jobs"),
        "budget",
        "field_estimate",
        safe_divide(booked_to_date, "budget").alias("spent_share"),
        is_true(booked_to_date - col("budget") > OVERRUN_TOLERANCE).alias(
            "is_over_budget"
        ),
    )
