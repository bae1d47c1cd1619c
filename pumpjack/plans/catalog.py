"""Schedulable jobs and the tables that each one materializes."""

from pumpjack.marts.benchmarks import peers
from pumpjack.marts.crm import owners
from pumpjack.marts.drilling import (
    activity,
    completions,
    jobs,
    open_jobs,
    reviews,
    spend_model,
    wellbores,
)
from pumpjack.marts.field import operations
from pumpjack.marts.ledger import (
    accounts,
    balances,
    details,
    dimensions,
    lineage,
    reports,
    statement,
)
from pumpjack.marts.marketing import gas, prices
from pumpjack.marts.ownership import audit, company, decks, transfers
from pumpjack.marts.performance import comparisons, curves, scorecard
from pumpjack.marts.planning import economics, forecasts, reserves, series
from pumpjack.marts.production import allocations, downtime, readings, statuses, volumes
from pumpjack.marts.quality import feeds, ledger
from pumpjack.marts.subledger import partners, payables, receivables, references
from pumpjack.marts.wells import (
    candidates,
    finance,
    golden,
    headers,
    identity,
    stewardship,
)
from pumpjack.plans.extracts import EXTRACTS

JOBS = {
    "well_master": [
        candidates.well_spine,
        golden.golden_wells,
        stewardship.well_classes,
        stewardship.well_conflicts,
        stewardship.well_master_quality,
    ],
    "finance": [
        accounts.statement_map,
        accounts.chart_of_accounts,
        dimensions.party_directory,
        details.ledger_details,
        statement.operating_statement_lines,
        reports.ledger_operations_report,
        dimensions.afe_spend,
        dimensions.fiscal_calendar,
        receivables.receivable_aging,
        receivables.receivable_detail,
        payables.check_register,
    ],
    "planning": [
        economics.economics_monthly,
        economics.economics_variance,
        reserves.reserves_wells,
        forecasts.forecast_segments,
        forecasts.forecast_summary,
        forecasts.forecast_by_phase,
    ],
    "production": [
        headers.well_header,
        headers.asset_companies,
        allocations.production_activity,
        downtime.downtime_detail,
        readings.production_targets,
        readings.tank_inventory,
        company.company_interest,
        company.lease_nri,
        reports.ledger_operations_report,
        gas.shrink_yield_monthly,
        prices.price_curve,
    ],
    "field": [
        operations.field_assets,
        operations.field_production,
        operations.field_downtime,
        operations.run_tickets,
        operations.field_asset_readings,
    ],
    "drilling": [
        jobs.drilling_jobs,
        jobs.job_plan_variance,
        activity.drilling_costs,
        activity.drilling_time,
        activity.npt_and_safety_events,
        activity.daily_drilling,
        completions.stimulations,
        completions.well_equipment,
        wellbores.wellbore_zones,
        wellbores.survey_stations,
    ],
    "scorecard": [
        volumes.production_daily,
        volumes.production_monthly,
        downtime.downtime_events,
        scorecard.well_scorecard,
    ],
    "owner_relations": [owners.crm_owner_directory],
    "applications": [series.daily_forecast, *EXTRACTS.values()],
    "well_facts": [
        golden.golden_wells,
        volumes.production_daily,
        volumes.production_monthly,
        downtime.downtime_events,
        readings.meter_readings,
        readings.distribution_daily,
        readings.production_targets,
        readings.tank_inventory,
        readings.lift_readings,
        readings.well_tests,
        readings.completion_parameters,
        readings.completion_status_history,
        readings.facility_monthly,
    ],
    "partners": [
        references.share_references,
        payables.payable_activity,
        partners.partner_billing,
        partners.revenue_distribution,
        partners.owner_statements,
        decks.interest_history,
        decks.well_owners,
    ],
    "month_end": [
        balances.trial_balance,
        balances.ledger_by_account_class,
        balances.ledger_drilldown,
        statement.operating_statement_by_line,
        comparisons.cost_versus_budget,
    ],
    "reserves": [
        reserves.planning_wells,
        reserves.planning_runs,
        reserves.reserves_economics,
        reserves.reserves_forecasts,
        economics.economics_as_first_loaded,
    ],
    "reporting": [
        finance.finance_wells,
        golden.golden_well_lineage,
        scorecard.well_lifetime_totals,
        headers.company_labels,
        accounts.account_classes,
        reports.ledger_operations_labelled,
        receivables.receivable_register,
        readings.completion_status,
        statuses.monthly_status_counts,
        gas.gas_contracts,
        owners.masked_contacts,
    ],
    "drilling_reports": [
        reviews.recent_jobs,
        reviews.cost_time_metrics,
        reviews.completion_safety_metrics,
        reviews.drilling_spend_by_well,
        reviews.rig_time_by_activity,
        reviews.event_losses_by_category,
        reviews.stimulation_by_type,
    ],
    "benchmarks": [
        peers.benchmark_wells,
        peers.benchmark_production,
        peers.benchmark_materials,
        peers.benchmark_consumables,
    ],
    "analyses": [
        comparisons.capital_reconciliation,
        comparisons.forecast_versus_actual,
        curves.approx_type_curve,
        curves.decline_curve_fit,
        audit.revenue_interest_audit,
        transfers.ownership_changes,
        identity.well_identity_clusters,
        lineage.ledger_allocation_roots,
        spend_model.spend_category_model,
    ],
    "monitors": [
        feeds.source_freshness,
        feeds.orphan_references,
        feeds.duplicate_unit_days,
        open_jobs.stale_open_jobs,
        ledger.ledger_rule_checks(),
        ledger.ledger_balance_check,
        ledger.ledger_daily_anomalies,
        ledger.load_gap_anomalies,
        ledger.ledger_profile,
    ],
}

NIGHTLY_JOBS = (
    "well_master",
    "finance",
    "planning",
    "production",
    "field",
    "drilling",
    "scorecard",
    "owner_relations",
    "applications",
)
