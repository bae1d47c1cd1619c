"""Hand-calculated test cases that catch business rule errors shared by the Spark code and the cross-check SQL."""

from datetime import timedelta

from pumpjack.marts.drilling.activity import daily_drilling, drilling_summary
from pumpjack.marts.ledger.accounts import chart_of_accounts
from pumpjack.marts.marketing.gas import shrink_and_yield
from pumpjack.marts.ownership.audit import assign_effective_decks
from pumpjack.marts.ownership.company import lease_nri
from pumpjack.marts.planning.forecasts import forecast_uncertainty
from pumpjack.marts.production.downtime import downtime_events
from pumpjack.marts.production.volumes import well_months
from pumpjack.marts.quality.ledger import ledger_balance_check
from pumpjack.marts.subledger.receivables import receivable_aging
from pumpjack.marts.wells.golden import golden_wells
from pumpjack.marts.wells.headers import well_vocabularies
from pumpjack.settings import DEFAULT_AS_OF
from pumpjack.sources.tables import (
    DRILLING_RECORDS,
    LEDGER_LINES,
    LEDGER_MASTERS,
    OUTSIDE_RECORDS,
    PLANNING_DOCS,
    STATEMENT_SHEET,
    SUBLEDGER_LINES,
    UNIT_ENTRIES,
    WELL_RECORDS,
)
from tests.support import frame, to_sorted_tuples


def test_golden_wells_apply_source_priority_per_field(sources):
    sources.land(
        WELL_RECORDS,
        dict(
            record_id="a1",
            kind="accounting",
            record_type="W",
            well_code="410100001",
            well_name="Booked",
        ),
        dict(
            record_id="a2",
            kind="accounting",
            record_type="W",
            well_code="420100001",
            is_operated=False,
        ),
        dict(
            record_id="a3",
            kind="accounting",
            record_type="W",
            well_code="ULG100001",
            is_operated=True,
        ),
        dict(
            record_id="d",
            kind="drilling",
            eid="100001",
            api_10="4200112345",
            operator_name="Ostrevane Oil",
        ),
        dict(
            record_id="p",
            kind="production",
            eid="100001",
            sub_type="Oil Well",
            status="flowing",
            county="usa",
        ),
        dict(
            record_id="t",
            kind="third_party",
            api_14="42001123450100",
            well_name="Public",
            county="DE WITT",
        ),
    )
    columns = [
        "eid",
        "accounting_id",
        "well_name",
        "name_source",
        "api_14",
        "county",
        "status",
        "is_operated",
    ]
    assert to_sorted_tuples(sources.evaluate(golden_wells), *columns) == [
        (
            "100001",
            "a1",
            "Booked",
            "accounting",
            "42001123450000",
            "De Witt",
            "PRODUCING",
            True,
        )
    ]


def test_well_months_aggregate_by_well_and_keep_unmatched_units_separate(spark):
    daily_df = frame(
        spark,
        "unit_id string, eid string, production_date date, oil_bbl double, gas_mcf double",
        ("u1", "1", "2024-01-01", 10.0, 60.0),
        ("u2", "1", "2024-01-31", 5.0, None),
        ("1", None, "2024-01-01", None, None),
        ("2", None, "2024-01-01", 1.0, None),
    ).selectExpr("*", "0.0d as water_bbl", "0.0d as ngl_bbl")
    assert to_sorted_tuples(
        well_months(daily_df), "well_key", "oil_bbl", "gross_boe"
    ) == [("eid:1", 15, 25), ("unit:1", 0, 0), ("unit:2", 1, 1)]


def test_consecutive_downtime_days_merge_into_one_event(sources):
    entries = [
        dict(
            idrec=f"d{day}",
            dttm=f"2024-01-0{day}",
            dttm_end=f"2024-01-0{day}",
            duration=hours / 24,
        )
        for day, hours in [(1, 24), (2, 6), (4, 3)]
    ]
    sources.land(
        UNIT_ENTRIES,
        *entries,
        kind="downtime",
        idrecparent="c",
        entry_type="Single Day",
    )
    assert to_sorted_tuples(
        sources.evaluate(downtime_events), "event_id", "event_hours", "days_down"
    ) == [("d1", 30, 1), ("d4", 3, 0)]


def test_receivables_netting_aging_buckets_and_closeouts(sources):
    sources.land(
        LEDGER_MASTERS,
        dict(master_id=1, kind="company"),
        dict(master_id=2, kind="owner"),
    )
    ages = [-1, 0, 1, 30, 31, 90, 91]
    invoices = [
        dict(
            line_id=n,
            voucher_id=n,
            type_code=n,
            entry_date=DEFAULT_AS_OF - timedelta(age),
        )
        for n, age in enumerate(ages)
    ]
    sources.land(
        SUBLEDGER_LINES,
        *invoices,
        kind="ar_invoice",
        company_id=1,
        party_id=2,
        amount=1000,
    )
    sources.land(
        SUBLEDGER_LINES,
        dict(line_id=10, kind="ar_payment", invoice_id=6, amount=-400),
        dict(line_id=11, kind="ar_adjustment", invoice_id=6, amount=-50),
        dict(line_id=12, kind="ar_netting", invoice_id=6, amount=100),
        dict(line_id=13, kind="ar_closeout", voucher_id=1, target_voucher_id=0),
    )
    actual = [
        (
            *(
                f"{name} {value}"
                for name, value in row.asDict().items()
                if name.startswith("due") and value
            ),
            row.is_open,
        )
        for row in sorted(sources.evaluate(receivable_aging).collect())
    ]
    assert actual == [
        ("due_current 1000.00", False),
        ("due_current 1000.00", False),
        ("due_1_30 1000.00", True),
        ("due_1_30 1000.00", True),
        ("due_31_60 1000.00", True),
        ("due_61_90 1000.00", True),
        ("due_over_90 450.00", True),
    ]


def test_lease_nri_applies_cap_and_default(spark):
    cases = {
        "a": (40, 50),
        "b": (45, 50),
        "c": (40, None),
        "d": (None, 50),
        "e": (40, 0),
    }
    rows = [
        (eid, 1, measure, "All Products", pct)
        for eid, percentages in cases.items()
        for measure, pct in zip(["NRI", "WI"], percentages)
    ]
    interests_df = frame(
        spark,
        "eid string, company_id int, measure string, product string, interest_pct decimal(12,8)",
        *rows,
    )
    assert dict(to_sorted_tuples(lease_nri(interests_df), "eid", "oil_lease_nri")) == {
        "a": 80,
        "b": 85,
        "c": 75,
        "d": None,
        "e": None,
    }


def test_product_specific_deck_takes_precedence_over_newer_general_deck(spark):
    decks_df = frame(
        spark,
        "deck_id int, product string, effective_date date",
        (1, "OIL", "2024-02-01"),
        (2, None, "2024-01-01"),
        (3, None, "2024-03-01"),
        (4, None, "2024-03-01"),
    ).selectExpr("*", "'w' as well_id", "'revenue' as deck_type", "'1' as set_code")
    expected = [
        ("GAS", "2023-12-31", None),
        ("GAS", "2024-03-01", 4),
        ("OIL", "2024-01-15", 2),
        ("OIL", "2024-06-01", 1),
    ]
    sales_df = frame(
        spark,
        "well_id string, product string, entry_date date",
        *(("w", *sale[:2]) for sale in expected),
    )
    assert (
        to_sorted_tuples(
            assign_effective_decks(sales_df, decks_df),
            "product",
            "entry_date",
            "deck_id",
        )
        == expected
    )


def test_time_logs_join_on_best_available_key_without_fallback_when_unmatched(sources):
    sources.land(
        DRILLING_RECORDS,
        dict(idrec="r4", kind="report", report_number=4),
        dict(idrec="r5", kind="report", report_number=5),
        dict(idrec="by date", kind="time_log", duration=0.5),
        dict(idrec="by number", kind="time_log", report_number=4, duration=0.25),
        dict(
            idrec="wrong id",
            kind="time_log",
            parent_id="gone",
            report_number=4,
            duration=1.0,
        ),
        dict(idrec="too long", kind="time_log", parent_id="r5", duration=1.5),
        job_id="j",
        started_at="2024-01-01 06:00:00",
    )
    columns = [
        "report_id",
        "logged_hours",
        "used_number_fallback",
        "used_date_fallback",
    ]
    assert to_sorted_tuples(sources.evaluate(daily_drilling), *columns) == [
        ("r4", 6, True, False),
        ("r5", 12, False, True),
    ]


def test_npt_share_is_capped_and_null_without_logged_hours(sources):
    sources.land(DRILLING_RECORDS, dict(idrec="j", kind="job", category="Drilling"))
    for eid, npt_days, logged_days in [
        ("100001", 0.25, 1.0),
        ("100002", 1.5, 1.0),
        ("100003", 0.25, 0.0),
    ]:
        sources.land(WELL_RECORDS, dict(record_id=eid, kind="drilling", eid=eid))
        sources.land(
            DRILLING_RECORDS,
            dict(idrec=f"n{eid}", kind="npt", duration=npt_days),
            dict(idrec=f"t{eid}", kind="time_log", duration=logged_days),
            well_id=eid,
            job_id="j",
        )
    assert to_sorted_tuples(
        sources.evaluate(drilling_summary), "npt_share", "is_npt_anomaly"
    ) == [(0.25, False), (1, True), (None, True)]


def test_forecast_spread(sources):
    body = '{"EUR": 1, "P10": {"EUR": "400000"}, "P50": {"EUR": 250000}, "P90": {"EUR": 100000}}'
    sources.land(
        PLANNING_DOCS,
        dict(
            doc_id="f",
            kind="forecast",
            forecast_type="rate",
            is_forecasted=True,
            body=body,
        ),
    )
    assert to_sorted_tuples(sources.evaluate(forecast_uncertainty)) == [
        ("f", 300_000, 120, 4, 250_000, None, "OK")
    ]


def test_shrink_and_yield(sources):
    statement = {
        "inlet_mcf": 1000.0,
        "allocated_residue_mcf": 800.0,
        "allocated_gallons": {"c2": 4200.0},
    }
    sources.land(
        OUTSIDE_RECORDS,
        dict(record_id="s", kind="gas_statement", gas_statement=statement),
    )
    assert to_sorted_tuples(
        sources.evaluate(shrink_and_yield),
        "basis",
        "shrink_factor",
        "c2_yield",
        "total_yield_per_mmcf",
    ) == [("allocated", 0.8, 0.1, 100), ("settled", None, None, 0)]


def test_balance_check_tolerates_one_cent_imbalance(sources):
    sources.land(
        LEDGER_LINES,
        dict(gl_id=1, company_id=1, net_value="0.01"),
        dict(gl_id=2, company_id=2, net_value="-0.02"),
        is_posted=True,
    )
    assert to_sorted_tuples(
        sources.evaluate(ledger_balance_check), "company_id", "imbalance"
    ) == [(2, "0.0200")]


def test_supports_custom_terms_and_categories(sources):
    sources.land(
        WELL_RECORDS,
        dict(record_id="w", kind="drilling", status="TESTING", lift_method="testing"),
    )
    terms_df = sources.evaluate(
        well_vocabularies, own_terms={"status": {"Testing": "PRODUCING"}}
    )
    assert to_sorted_tuples(terms_df, "status", "lift_method") == [
        ("PRODUCING", "TESTING")
    ]

    sources.land(LEDGER_MASTERS, dict(master_id=1, kind="account", code="900 / 1"))
    sources.land(
        STATEMENT_SHEET,
        dict(sheet_row=2, account="900 / 1"),
        dict(sheet_row=1, report_header="TRAINING", logic="TITLE ONLY"),
    )
    assert to_sorted_tuples(sources.evaluate(chart_of_accounts), "category") == [
        (None,)
    ]
    assert to_sorted_tuples(
        sources.evaluate(chart_of_accounts, own_categories={"TRAINING": "G&A"}),
        "category",
    ) == [("G&A",)]
