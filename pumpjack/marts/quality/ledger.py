"""Data quality checks, profiling and anomaly detection for the general ledger."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    year,
)

from pumpjack.functions.aggregates import sum_where
from pumpjack.functions.nulls import or_zero, all_not_null
from pumpjack.functions.rules import decode
from pumpjack.marts.ledger.sources import LEDGER, LEDGER_TOTAL_TYPE
from pumpjack.operators.checks import (
    WARN,
    Rule,
    accepted_values,
    check_rows,
    expression,
    max_length,
    not_null,
)
from pumpjack.operators.profiling import (
    flag_anomalies,
    get_longest_daily_gap,
    profile,
    get_top_values,
)
from pumpjack.operators.reshape import explode_labelled_rows
from pumpjack.plans.model import Model, model
from pumpjack.sources.tables import LEDGER_LINES

LEDGER_RULES = (
    not_null("company_id"),
    not_null("account_id"),
    not_null("journal_date"),
    not_null("source_module", WARN),
    accepted_values("source_module", ["GL", "AP", "Revenue", "AR"], WARN),
    max_length("description", 1000, WARN),
    expression("posted_has_time", "not is_posted or posted_at is not null"),
)

BALANCE_TOLERANCE = Decimal("0.01")

# Number of standard deviations from the mean beyond which a day is flagged as anomalous.
DAILY_Z_SCORE_THRESHOLDS = {"line_count": 4, "net_sum": 3, "zero_count": 3}
GAP_Z_SCORE_THRESHOLD = 3

PROFILED_COLUMNS = [
    "journal_date",
    "accrual_date",
    "cash_date",
    "source_module",
    "currency_id",
    "well_id",
    "voucher_id",
]
TOP_VALUE_COLUMNS = ["source_module", "currency_id", "well_id", "description"]
TOP_VALUE_COUNT = 5

CARDINALITY_COLUMNS = {
    "wells": "well_id",
    "vouchers": "voucher_id",
    "vendor_count": "entity_vendor_id",
}
# HyperLogLog sketches with 2^15 buckets have a standard error of 0.6%.
SKETCH_LOG2_BUCKETS = 15


def ledger_rule_checks(rules: Sequence[Rule] = LEDGER_RULES) -> Model:
    """Build a model that validates all ledger lines against the given rules."""
    return Model(
        "ledger_rule_checks",
        lambda lines: check_rows(lines, rules, "gl_id"),
        [LEDGER],
        key=["rule"],
        purpose="How many ledger lines fail each row test.",
    )


@model(LEDGER, key=["company_id", "journal_date"])
def ledger_balance_check(lines: DataFrame) -> DataFrame:
    """Return the companies and journal dates whose posted debits and credits differ by more than one cent."""
    amount = col("net_value")
    daily_totals = (
        lines.where("is_posted")
        .groupBy("company_id", "journal_date")
        .agg(
            count("*").alias("line_count"),
            sum_where(amount > 0, amount).cast(LEDGER_TOTAL_TYPE).alias("debits"),
            sum_where(amount < 0, -amount).cast(LEDGER_TOTAL_TYPE).alias("credits"),
        )
    )
    imbalance = F.abs(col("debits") - col("credits")).cast(LEDGER_TOTAL_TYPE)
    return daily_totals.withColumn("imbalance", imbalance).where(
        col("imbalance") > lit(BALANCE_TOLERANCE)
    )


@model(LEDGER, key=["journal_date", "metric"])
def ledger_daily_anomalies(lines: DataFrame) -> DataFrame:
    """Score each journal date's line count, posted net sum and posted zero-amount count against all prior dates."""
    is_posted = col("is_posted")
    daily_totals = (
        lines.where(all_not_null("journal_date"))
        .groupBy("journal_date")
        .agg(
            count("*").alias("line_count"),
            sum_where(is_posted, "net_value").alias("net_sum"),
            count_if(is_posted & (or_zero("net_value") == 0)).alias("zero_count"),
        )
    )
    metrics = {
        name: {"value": col(name).cast("double")} for name in DAILY_Z_SCORE_THRESHOLDS
    }
    time_series = daily_totals.select(
        "journal_date", explode_labelled_rows("metric", metrics)
    )
    return flag_anomalies(
        time_series,
        "journal_date",
        decode("metric", DAILY_Z_SCORE_THRESHOLDS),
        series=["metric"],
    )


@model(LEDGER_LINES, key=["load_date"])
def load_gap_anomalies(raw: DataFrame) -> DataFrame:
    """Score each day's longest gap between ledger syncs, in seconds, against all prior days."""
    daily_gaps = get_longest_daily_gap(raw, "synced_at").withColumnRenamed(
        "day", "load_date"
    )
    return flag_anomalies(daily_gaps, "load_date", GAP_Z_SCORE_THRESHOLD)


@model(LEDGER, key=["column_name"])
def ledger_profile(lines: DataFrame) -> DataFrame:
    """Profile nulls, distinct values and ranges for the main ledger columns."""
    return profile(lines, PROFILED_COLUMNS)


@model(LEDGER, key=["column_name", "value_rank"])
def ledger_top_values(lines: DataFrame) -> DataFrame:
    """Return the most frequent modules, currencies, wells and descriptions."""
    return get_top_values(lines, TOP_VALUE_COLUMNS, TOP_VALUE_COUNT).select(
        "column_name",
        "value_rank",
        "value",
        col("row_count").alias("line_count"),
        "share_pct",
    )


@model(LEDGER, key=["company_id", "journal_year"])
def approx_ledger_cardinality(lines: DataFrame) -> DataFrame:
    """Estimate distinct wells, vouchers and vendors per company and year using fixed-size HyperLogLog sketches."""
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(column, SKETCH_LOG2_BUCKETS)).alias(name)
        for name, column in CARDINALITY_COLUMNS.items()
    ]
    grouped = lines.groupBy("company_id", year("journal_date").alias("journal_year"))
    return grouped.agg(count("*").alias("line_count"), *estimates)
