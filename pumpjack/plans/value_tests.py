"""Data quality tests on the stored marts: accepted values, null checks and non-negative hours."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count_if, expr, inline, lit, struct, when

from pumpjack.marts.crm.owners import crm_owner_directory
from pumpjack.marts.drilling.activity import (
    drilling_costs,
    drilling_time,
    npt_and_safety_events,
)
from pumpjack.marts.drilling.completions import stimulations
from pumpjack.marts.drilling.jobs import drilling_jobs
from pumpjack.marts.field.operations import field_asset_readings, run_tickets
from pumpjack.marts.ledger.accounts import statement_map
from pumpjack.marts.ownership.decks import interest_history
from pumpjack.marts.production import readings
from pumpjack.marts.production.downtime import downtime_events
from pumpjack.marts.subledger.partners import revenue_distribution
from pumpjack.marts.subledger.receivables import receivable_aging
from pumpjack.operators import checks
from pumpjack.operators.checks import ERROR, WARN, Rule
from pumpjack.operators.reshape import union_tagged
from pumpjack.plans.build import Build
from pumpjack.plans.model import Model
from pumpjack.plans.staging import get_required_change_feeds
from pumpjack.plans.warehouse import Warehouse
from pumpjack.settings import DEFAULT_AS_OF, Settings


class ValueTest(NamedTuple):
    """A data quality rule for one mart column, applied to the rows that match the SQL predicate `among`."""

    mart: Model
    column: str
    name: str
    rule: Rule
    among: str = "true"

    def findings(self) -> Column:
        """Return the aggregate expression that builds this test's result row as a struct."""
        in_scope = expr(self.among)
        failure_count = count_if(in_scope & self.rule.fails())
        return struct(
            lit(self.column).alias("column_name"),
            lit(self.name).alias("test_name"),
            count_if(in_scope).alias("checked_rows"),
            failure_count.alias("failing_rows"),
            lit(self.rule.severity).alias("severity"),
            when(failure_count == 0, "pass")
            .otherwise(self.rule.severity)
            .alias("status"),
        )


def accepted_values(
    mart: Model, column: str, values: Sequence[str], severity: str = ERROR
) -> ValueTest:
    """Build a test that every non-null value in the column exactly matches one of `values`."""
    return ValueTest(
        mart,
        column,
        "accepted_values",
        checks.accepted_values(column, values, severity),
    )


def not_negative(
    mart: Model, column: str, severity: str = ERROR, among: str = "true"
) -> ValueTest:
    """Build a test that the column contains no negative values."""
    return ValueTest(
        mart,
        column,
        "not_negative",
        checks.in_range(column, low=0, severity=severity),
        among,
    )


def not_null(mart: Model, column: str, severity: str = ERROR) -> ValueTest:
    """Build a test that the column contains no nulls."""
    return ValueTest(mart, column, "not_null", checks.not_null(column, severity))


VALUE_TESTS = (
    accepted_values(run_tickets, "equipment_type", ["TANK", "METER"]),
    not_null(field_asset_readings, "record_date"),
    accepted_values(npt_and_safety_events, "event_type", ["npt", "check", "incident"]),
    not_negative(npt_and_safety_events, "hours", WARN, among="event_type = 'npt'"),
    not_null(drilling_time, "job_id"),
    not_null(drilling_time, "hours", WARN),
    not_negative(drilling_time, "hours", WARN),
    not_null(drilling_jobs, "category", WARN),
    *(
        not_null(drilling_costs, column, WARN)
        for column in ("job_id", "report_date", "cost")
    ),
    not_null(stimulations, "start_date", WARN),
    accepted_values(crm_owner_directory, "owner_source", ["contact", "company_only"]),
    not_null(crm_owner_directory, "full_name", WARN),
    accepted_values(
        statement_map, "value_type", ["NET QTY AMT", "NET VALUE AMT"], WARN
    ),
    accepted_values(
        statement_map, "product", ["OIL", "GAS", "NGL", "BOE", "OTHER"], WARN
    ),
    *(not_null(interest_history, column) for column in ("deck_type", "interest_type")),
    *(not_null(interest_history, column, WARN) for column in ("well_id", "owner_id")),
    not_null(receivable_aging, "remaining"),
    not_null(revenue_distribution, "production_month", WARN),
    not_null(downtime_events, "event_start"),
    not_null(readings.tank_inventory, "tank_date"),
    not_null(readings.production_targets, "target_date"),
    not_null(readings.facility_monthly, "facility_month"),
    not_null(readings.lift_readings, "completion_id"),
    not_null(readings.meter_readings, "reading_date", WARN),
    not_null(readings.distribution_daily, "disposition_date", WARN),
)


def value_test_results(tests: Sequence[ValueTest] = VALUE_TESTS) -> Model:
    """Return the model of the test results. Each mart is scanned once, and an empty mart passes all its tests."""
    marts = list(dict.fromkeys(test.mart for test in tests))

    def run_tests(*mart_dfs: DataFrame) -> DataFrame:
        results_by_mart = {
            mart.name: df.select(
                inline(array(*(test.findings() for test in tests if test.mart is mart)))
            )
            for mart, df in zip(marts, mart_dfs)
        }
        return union_tagged(results_by_mart, "table_name")

    return Model(
        "value_test_results",
        run_tests,
        marts,
        key=["table_name", "column_name", "test_name"],
    )


def mart_value_tests(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tests: Sequence[ValueTest] = VALUE_TESTS,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the tests against the stored marts, building only missing ones, and write one result row per test.

    A failed test reports its severity as its status. Failures do not stop other tests or modify any mart.
    """
    results_model = value_test_results(tests)
    tables = [table for mart in results_model.inputs for table in mart.stored_parts]
    warehouse = Warehouse(
        spark,
        source_dir,
        output_dir,
        Settings(as_of=as_of),
        get_required_change_feeds(tables),
    )
    Build(warehouse, [*tables, results_model], only_if_missing=tables).run()
    return warehouse.frame(results_model)
