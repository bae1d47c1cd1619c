"""Tests for metric requests."""

from datetime import date

import pytest

from pumpjack.cli import main
from pumpjack.marts.drilling.metric_catalog import RATIOS
from pumpjack.marts.drilling.metrics import FACT_BY_METRIC, Between, MetricRequest
from pumpjack.marts.drilling.queries import metrics_on_request
from pumpjack.plans.warehouse import Warehouse
from pumpjack.sources.tables import DRILLING_RECORDS, WELL_RECORDS
from pumpjack.storage.table import read_table
from tests.support import MODELS, assert_rows, assert_same_rows, to_sorted_tuples


@pytest.fixture
def ask(spark, sources):
    sources.land(
        WELL_RECORDS, dict(record_id="w", kind="drilling", eid="100001", state="Texas")
    )
    sources.land(
        DRILLING_RECORDS,
        dict(idrec="j1", kind="job", category="Drilling", depth_m=304.8),
        dict(idrec="j2", kind="job"),
        dict(idrec="r1", kind="report", job_id="j1", started_at="2024-01-31"),
        dict(idrec="r2", kind="report", job_id="j1", started_at="2024-02-01"),
        dict(
            idrec="c1",
            kind="cost",
            parent_id="r1",
            category="Rig",
            name="Acme",
            cost=1000.0,
        ),
        dict(
            idrec="c2",
            kind="cost",
            parent_id="r2",
            category="Fluids",
            name="Acme",
            cost=3000.0,
        ),
        dict(idrec="c3", kind="cost", parent_id="lost", cost=9999.0),
        *(
            dict(
                idrec=f"t{n}",
                kind="time_log",
                job_id="j1",
                duration=0.5,
                problem_duration=0.125,
            )
            for n in range(3)
        ),
        dict(idrec="b1", kind="wellbore"),
        well_id="w",
    )
    return lambda *args, **kwargs: metrics_on_request(
        spark, sources.path, MetricRequest(*args, **kwargs)
    )


def test_combining_fact_tables_does_not_fan_out(ask):
    [row] = ask([*FACT_BY_METRIC, *RATIOS], by=["state"]).collect()
    assert (row.state, row.jobs, row.wellbores, row.total_cost, row.vendor_count) == (
        "TX",
        2,
        1,
        13999,
        1,
    )
    assert (row.logged_hours, row.npt_share, row.cost_per_ft, row.cost_per_day) == (
        36,
        0.25,
        13.999,
        6999.5,
    )
    assert (row.incidents, row.incident_rate) == (0, None)


def test_grand_totals_and_null_groups(ask):
    assert to_sorted_tuples(ask(["jobs", "total_cost"])) == [(2, 13999)]
    assert to_sorted_tuples(ask(["total_cost"], by=["job_category"])) == [
        ("Drilling", 4000),
        (None, 9999),
    ]
    assert to_sorted_tuples(
        ask(["cost_lines"], by=["job_category"], where={"job_category": [None]})
    ) == [(None, 1)]


def test_known_jobs_only_excludes_facts_without_a_job(ask):
    assert to_sorted_tuples(ask(["jobs", "total_cost"], known_jobs_only=True)) == [
        (2, 4000)
    ]
    assert to_sorted_tuples(
        ask(["cost_lines"], by=["job_category"], known_jobs_only=True)
    ) == [("Drilling", 2), (None, 0)]


def test_predefined_breakdowns_include_facts_without_a_job(ask, sources):
    sources.land(
        DRILLING_RECORDS,
        dict(idrec="s1", kind="stimulation", category="Acid", quantity=2, cost=10.0),
        dict(
            idrec="s2",
            kind="stimulation",
            category="Acid",
            quantity=4,
            cost=60.0,
            job_id="j1",
        ),
        dict(idrec="n", kind="npt", category="Weather", duration=0.5),
        dict(idrec="t", kind="time_log", category="Trip", duration=0.25),
        started_at="2019-05-05",
    )
    schema = (
        "year int, treatments long, stages_per_treatment double, cost_per_stage double"
    )
    assert_rows(
        sources.evaluate(MODELS["stimulation_by_type"]), schema, (2019, 2, 3, 10)
    )
    schema = "event_category string, year int, countable_npt_hours double"
    assert_rows(
        sources.evaluate(MODELS["event_losses_by_category"]),
        schema,
        ("Weather", 2019, 12),
    )
    schema = "job_category string, productive_hours double"
    assert_rows(
        sources.evaluate(MODELS["rig_time_by_activity"]),
        schema,
        ("Drilling", 27),
        (None, 6),
    )
    spend_df = sources.evaluate(MODELS["drilling_spend_by_well"]).where(
        "eid = '100001'"
    )
    assert_rows(
        spend_df,
        "spend_category string, total_cost double",
        ("Rig", 1000),
        ("Fluids", 3000),
        (None, 9999),
    )


def test_breakdowns_reconcile_with_fact_tables_on_sample_data(spark, data_dir):
    warehouse = Warehouse(spark, str(data_dir / "sf0.1"))
    for breakdown, count_expr, fact in [
        ("stimulation_by_type", "treatments", "stimulations"),
        ("drilling_spend_by_well", "cost_lines", "drilling_costs"),
        ("rig_time_by_activity", "time_logs", "drilling_time"),
        (
            "event_losses_by_category",
            "npt_events + safety_checks + incidents",
            "npt_and_safety_events",
        ),
    ]:
        [total] = (
            warehouse.frame(MODELS[breakdown]).selectExpr(f"sum({count_expr})").first()
        )
        assert total == warehouse.frame(MODELS[fact]).count()

    spend_df = (
        warehouse.frame(MODELS["drilling_spend_by_well"])
        .groupBy("eid")
        .sum("total_cost")
        .dropna()
    )
    summary_df = warehouse.frame(MODELS["drilling_summary"]).select(
        "eid", "drilling_cost"
    )
    assert_same_rows(
        *(df.toDF("eid", "cost").where("cost != 0") for df in (spend_df, summary_df))
    )


def test_groups_and_filters_by_fact_specific_dimensions(ask):
    february_filter = {"month": Between(date(2024, 2, 1), date(2024, 2, 29))}
    assert to_sorted_tuples(
        ask(["total_cost"], by=["spend_category"], where=february_filter)
    ) == [("Fluids", 3000)]


def test_cli_runs_metric_request(spark, ask, sources, output_dir):
    command = "metrics total_cost --by eid --where month 2024-01-01 --where state TX OK"
    main([*command.split(), "--source", sources.path, "--output", output_dir])
    assert to_sorted_tuples(read_table(spark, output_dir)) == [("100001", 1000)]


def test_rejects_double_counting_requests_and_unknown_metrics():
    with pytest.raises(ValueError, match="drilled_ft.* cannot be cut by .*vendor_name"):
        MetricRequest(["cost_per_ft"], by=["vendor_name"])
    with pytest.raises(ValueError, match="unknown metrics"):
        MetricRequest(["luck"])
