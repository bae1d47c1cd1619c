"""Check the well, planning, subledger and reporting marts against hand-calculated rows and expected schemas."""

import json
from datetime import date

import pytest

from pumpjack.marts.planning.queries import partial_update_load
from pumpjack.marts.production.queries import monthly_status_counts
from pumpjack.sources.tables import (
    ALLOCATIONS,
    DECK_RECORDS,
    DRILLING_RECORDS,
    LEDGER_MASTERS,
    OUTSIDE_RECORDS,
    PLANNING_DOCS,
    SUBLEDGER_LINES,
    UNIT_ENTRIES,
    WELL_RECORDS,
)
from tests.support import MODELS, assert_rows

BBL = 0.158987294928
MCF = 28.316846592
FT = 0.3048
LB = 0.45359237


@pytest.fixture
def mart(sources):
    return lambda name, **settings: sources.evaluate(MODELS[name], **settings)


@pytest.fixture
def well(sources):
    """Land one well present in every source system and one present only in the drilling system."""
    sources.land(
        WELL_RECORDS,
        dict(
            record_id="a",
            kind="accounting",
            record_type="W",
            well_code="410100001",
            state="Texas",
            county="Ashvane",
        ),
        dict(
            record_id="l",
            kind="planning",
            record_type="company",
            lateral_ft=7500.0,
            vertical_ft=9000.0,
        ),
        dict(
            record_id="d",
            kind="drilling",
            api_10="4200112345",
            operator_name="Ostrevane",
            well_name="First",
        ),
        dict(
            record_id="u",
            kind="production",
            record_type="pvunitcomp",
            sub_type="Oil Well",
            status="Flowing - Casing",
            lift_method="Shut In",
        ),
        dict(
            record_id="t",
            kind="third_party",
            api_14="42001123450000",
            configuration="Pilot & Lateral",
            lift_method="Gas Lift",
            first_production_date="2025-05-01",
            lateral_ft=1000.0,
            latitude=31.0,
            longitude=-102.0,
            operator_name="Other",
            spud_date="2024-01-01",
            completion_date="2024-06-01",
        ),
        dict(record_id="d2", kind="drilling", eid="100002"),
        eid="100001",
    )


def test_well_scorecard_and_lifetime_totals(sources, well, mart):
    days = [
        ("2025-04-09", 0, 0),
        ("2025-05-01", 10, 60),
        ("2025-06-01", 4, 36),
        ("2025-06-21", 8, 12),
    ]
    rows = [
        dict(idrec=day, dttm=day, volprodallocoil=oil * BBL, volprodallocgas=gas * MCF)
        for day, oil, gas in days
    ]
    sources.land(
        ALLOCATIONS,
        *rows,
        dict(idrec="more", dttm="2025-05-31", volprodallocoil=BBL),
        idrecunit="u",
    )
    sources.land(
        UNIT_ENTRIES,
        dict(idrec="c", kind="completion", idrecparent="u"),
        dict(
            idrec="old",
            kind="downtime",
            idrecparent="c",
            dttm="2024-06-30",
            duration=0.5,
        ),
        dict(
            idrec="new",
            kind="downtime",
            idrecparent="c",
            dttm="2024-07-01",
            duration=0.25,
        ),
    )
    sources.land(
        DRILLING_RECORDS,
        dict(idrec="j", kind="job", category="Drilling"),
        dict(idrec="k", kind="cost", cost=500.0),
        dict(idrec="t", kind="time_log", job_id="j", duration=1.0),
        dict(idrec="n", kind="npt", duration=0.25),
        dict(
            idrec="s",
            kind="stimulation",
            job_id="j",
            quantity=9,
            mass_kg=3000 * LB,
            depth_m=10 * FT,
        ),
        well_id="d",
    )
    assert_rows(
        mart("well_scorecard"),
        "status string, cumulative_boe double, peak_month date, producing_months long, oil_bbl_30d double,"
        " days_since_record int, drilling_cost double, npt_share double, proppant_per_ft double,"
        " downtime_hours double, events_12m long, has_statement boolean, has_completion boolean",
        ("PRODUCING", 41, "2025-05-01", 2, 6, 10, 500, 0.25, 300, 18, 1, False, True),
        ("UNKNOWN", *[None] * 10, False, False),
    )
    assert_rows(
        mart("well_lifetime_totals").where("eid = '100001'"),
        "basin string, cumulative_oil_bbl double, cumulative_gas_mcf double, first_production_month date,"
        " gas_mcf_30d double, statement_months long, drilling_job_count long, stages long, downtime_event_count long",
        ("Permian Basin", 23, 108, "2025-05-01", 24, None, 0, 9, 2),
    )


def test_golden_well_lineage_and_finance_wells(sources, well, mart):
    sources.land(
        ALLOCATIONS,
        dict(idrec="first", idrecunit="u", dttm="2025-05-01", volprodallocoil=BBL),
    )
    assert_rows(
        mart("golden_well_lineage"),
        "configuration string, lift_method string, vertical_ft double, api_source string, coordinates_source string,"
        " lateral_source string, operated_source string, first_production_source string",
        (
            "HORIZONTAL",
            None,
            9000,
            "drilling",
            "third_party",
            "planning",
            "inferred_from_operator",
            "production",
        ),
        ("UNKNOWN", *[None] * 7),
    )
    schema = "well_id string, well_name string, operated_status string, activity_status string"
    assert_rows(mart("finance_wells"), schema, ("a", "First", "OPERATED", "Producing"))


def test_current_status_and_monthly_status_counts(spark, sources, mart, tmp_path):
    sources.land(
        UNIT_ENTRIES,
        dict(idrec="c", kind="completion"),
        dict(idrec="1", idrecparent="c", dttm="2025-03-05", entry_type="Sold"),
        dict(
            idrec="2", idrecparent="c", dttm="2025-03-05", entry_type="FLOWING - casing"
        ),
        dict(
            idrec="3",
            idrecparent="c",
            dttm="2025-06-21",
            entry_type="Plugged & Abandoned",
        ),
        dict(idrec="4", idrecparent="c", dttm="2025-07-02", entry_type="Active"),
        dict(idrec="5", idrecparent="lost", dttm="2025-04-30", entry_type="Waiting"),
        dict(idrec="6", idrecparent="lost", dttm="2025-05-01", entry_type="esp"),
        kind="status",
    )
    assert_rows(
        mart("completion_status"),
        "status string, days_in_status int",
        ("PLUGGED_ABANDONED", 10),
    )
    schema = "status_month date, status string, is_mapped boolean, completions long"
    assert_rows(
        monthly_status_counts(spark, sources.path),
        schema,
        *(
            (f"2025-0{month}-01", "Producing", True, count)
            for month, count in [(3, 1), (4, 1), (5, 2), (6, 1)]
        ),
        ("2025-04-01", "Waiting", False, 1),
        ("2025-06-01", "Plugged & Abandoned", True, 1),
    )
    aliases_path = tmp_path / "aliases.csv"
    aliases_path.write_text(
        "alias,status\nflowing - casing,Waiting\nFlowing - Casing,Waiting\n"
    )
    remapped_df = monthly_status_counts(
        spark, sources.path, str(aliases_path), last_month=date(2025, 4, 1)
    )
    assert_rows(
        remapped_df,
        schema,
        ("2025-03-01", "Waiting", True, 1),
        ("2025-04-01", "Waiting", True, 2),
    )


def test_stale_open_jobs_and_recent_jobs(sources, mart):
    sources.land(
        DRILLING_RECORDS,
        dict(idrec="inherited", started_at="2022-12-31"),
        dict(idrec="listed", category="Old Type"),
        dict(idrec="forgotten"),
        dict(idrec="billed"),
        dict(idrec="closed", ended_at="2025-04-03", depth_m=720 * FT),
        dict(idrec="t", kind="time_log", job_id="forgotten", started_at="2025-06-01"),
        dict(idrec="r", kind="report", job_id="billed", started_at="2025-06-02"),
        dict(idrec="c", kind="cost", parent_id="r", cost=5.0),
        kind="job",
        started_at="2025-04-02",
    )
    assert_rows(
        mart("stale_open_jobs", legacy_job_categories=["Old Type"]),
        "job_id string, days_since_activity int, stale_category string, is_stale boolean",
        ("inherited", None, "legacy_acquisition", False),
        ("listed", None, "legacy_acquisition", False),
        ("forgotten", 30, "close_out_gap", True),
        ("billed", 29, "possibly_active", True),
    )
    assert_rows(
        mart("recent_jobs"),
        "job_id string, total_cost double, minutes_per_ft double",
        ("listed", None, None),
        ("forgotten", None, None),
        ("billed", 5, None),
        ("closed", None, 2),
    )


def test_monthly_economics_and_reserves_reports(sources, well, mart):
    measures = dict(
        gross_boe=50.0,
        wi_oil=60.0,
        wi_gas=75.0,
        net_gas_mcf=200.0,
        oil_revenue=1000.0,
        gas_revenue=300.0,
        ngl_revenue=100.0,
        condensate_revenue=40.0,
        oil_expense=50.0,
        oil_processing=20.0,
        gas_expense=30.0,
        ngl_expense=10.0,
        condensate_expense=4.0,
        water_disposal=15.0,
        ad_valorem_tax=8.0,
        severance_tax=45.0,
        condensate_severance=2.0,
        fixed_items=[60.0, None, 10.0],
        fixed_total=90.0,
        capex=500.0,
    )
    run_fields = dict(
        well_id="l", project_id="p", run_id="r", run_name="Year End Reserves"
    )
    sources.land(
        PLANNING_DOCS,
        dict(
            doc_id="o",
            kind="one_liner",
            body='{"shrunk_gas_btu": "1100"}',
            **run_fields,
        ),
        dict(
            doc_id="draft",
            kind="one_liner",
            well_id="l",
            project_id="q",
            run_id="s",
            run_name="Draft",
        ),
        dict(
            doc_id="past",
            kind="econ_month",
            parent_id="o",
            econ=dict(month=date(2019, 1, 1), **measures),
        ),
        dict(
            doc_id="next",
            kind="econ_month",
            parent_id="draft",
            econ=dict(month=date(2025, 7, 1)),
        ),
        dict(
            doc_id="f",
            kind="forecast",
            forecast_type="rate",
            body='{"EUR": 9}',
            **run_fields,
        ),
        dict(doc_id="g", kind="forecast", project_id="q", run_id="s"),
    )
    assert_rows(
        mart("economics_monthly"),
        "gross_wells int, net_wells double, net_gas_mmbtu double, net_oil_revenue double, operating_income double,"
        " cash_flow double",
        (1, 0.75, 220, 1004, 1206, 690),
        (0, 0, None, None, None, None),
    )
    schema = "run_name string, econ_month date, wells long, total_revenue double"
    assert_rows(
        mart("economics_history"), schema, ("Year End Reserves", "2019-01-01", 1, 1440)
    )
    assert_rows(
        mart("reserves_economics"), "doc_id string, cash_flow double", ("past", 690)
    )
    assert_rows(mart("reserves_forecasts"), "doc_id string, eur double", ("f", 9))


def test_partial_update_preserves_initially_loaded_measures(spark, sources, output_dir):
    def make_doc(doc_id, synced_at, capex, **extra):
        return dict(
            doc_id=doc_id,
            kind="econ_month",
            parent_id="o",
            synced_at=synced_at,
            econ={"capex": capex},
            **extra,
        )

    sources.land(
        PLANNING_DOCS,
        dict(
            doc_id="o",
            kind="one_liner",
            well_id="w1",
            run_at="2024-01-01",
            synced_at="2024-01-02",
        ),
        dict(
            doc_id="o",
            kind="one_liner",
            well_id="w2",
            run_at="2025-02-01",
            synced_at="2025-02-02",
        ),
        make_doc("kept", "2024-03-01", 1.0),
        make_doc("kept", "2024-04-01", 2.0),
        make_doc("kept", "2025-03-01", 3.0),
        make_doc("quiet", "2024-12-31", 4.0),
        make_doc("back", "2024-03-01", 5.0),
        make_doc("back", "2025-03-01", 6.0, is_deleted=True),
        make_doc("back", "2025-06-09", 7.0),
    )
    for _ in range(2):
        assert_rows(
            partial_update_load(spark, sources.path, output_dir),
            "doc_id string, well_id string, capex double, run_at timestamp_ntz, synced_at timestamp_ntz",
            ("kept", "w1", 2, "2025-02-01", "2025-03-01"),
            ("quiet", "w1", 4, "2024-01-01", "2024-12-31"),
            ("back", "w2", 7, "2025-02-01", "2025-06-09"),
        )
        sources.land(
            PLANNING_DOCS,
            dict(doc_id="o", kind="one_liner", is_deleted=True, synced_at="2025-06-20"),
        )


def test_planning_wells_and_runs(sources, well, mart):
    assert_rows(
        mart("planning_wells"),
        "total_depth_ft double, well_class string",
        (16500, "Medium Lateral"),
    )
    sources.land(
        PLANNING_DOCS,
        dict(doc_id="a", kind="forecast", run_name="Draft", run_at="2024-01-01"),
        dict(
            doc_id="b",
            kind="one_liner",
            run_name="Mid Year Reserves",
            run_at="2024-02-01",
        ),
        well_id="l",
        run_id="r",
    )
    schema = "run_name string, wells long, is_approved boolean"
    assert_rows(mart("planning_runs"), schema, ("Mid Year Reserves", 1, True))


def test_voided_check_lines_count_as_paid_but_not_as_first_payment(sources, mart):
    sources.land(LEDGER_MASTERS, dict(master_id=5, kind="vendor", name="Acme"))
    invoice = dict(
        kind="ap_invoice", party_id=5, entry_date="2025-01-01", due_date="2025-06-30"
    )
    sources.land(
        SUBLEDGER_LINES,
        *(
            dict(line_id=line_id, amount=amount, **invoice)
            for line_id, amount in [(1, 100), (2, 50), (3, None)]
        ),
        dict(line_id=4, kind="ap_check", entry_date="2025-01-03"),
        dict(line_id=5, kind="ap_check", entry_date="2025-01-11"),
        dict(
            line_id=6,
            kind="ap_check_line",
            invoice_id=1,
            check_id=4,
            amount=40,
            voided_date="2025-01-05",
        ),
        dict(
            line_id=7,
            kind="ap_check_line",
            invoice_id=1,
            check_id=5,
            amount=58,
            discount=2,
            withholding=7,
        ),
    )
    assert_rows(
        mart("payable_activity"),
        "vendor_name string, paid decimal(38,2), remaining decimal(38,2), check_count long, days_to_first_payment int,"
        " has_voided boolean, is_fully_paid boolean, is_overdue boolean",
        ("Acme", 98, 0, 2, 10, True, True, False),
        ("Acme", 0, 50, 0, None, False, False, True),
        ("Acme", 0, None, 0, None, False, False, False),
    )


def test_receivable_register_keeps_invoice_with_unknown_owner(sources, mart):
    sources.land(
        SUBLEDGER_LINES,
        dict(line_id=1, kind="ar_invoice", party_id=9, type_code=4, status_code=1),
    )
    schema = "invoice_id long, invoice_type string, statement_status string, owner_name string"
    assert_rows(mart("receivable_register"), schema, (1, "JIB", "CLOSED", None))


def test_company_interest_uses_latest_eligible_deck(sources, well, mart):
    sources.land(
        DECK_RECORDS,
        dict(node_id=1, kind="set", code="1", deck_type="revenue", well_id="a"),
        *(
            dict(node_id=n, kind="deck", parent_id=1, effective_date=f"202{n}-01-01")
            for n in (2, 3, 4)
        ),
        *(
            dict(
                node_id=10 * n,
                kind="revision",
                parent_id=n,
                revision_state=1,
                is_imported=n == 4,
            )
            for n in (2, 3, 4)
        ),
        *(
            dict(
                node_id=100 + n,
                kind="participant",
                parent_id=revision,
                company_id=7,
                decimal_interest=share,
            )
            for n, (revision, share) in enumerate(
                [(20, 0.9), (30, 0.5), (30, 0.125), (40, 0.1)]
            )
        ),
    )
    assert_rows(
        mart("company_interest"),
        "eid string, measure string, product string, effective_date date, interest_pct decimal(12,8)",
        ("100001", "NRI", "All Products", "2023-01-01", 62.5),
    )


def test_lift_type_precedence_is_method_then_equipment_then_objective(
    sources, well, mart
):
    sources.land(
        DRILLING_RECORDS,
        dict(idrec="1", kind="tubing", remark="with ESP"),
        dict(idrec="2", kind="rod", ended_at="2024-01-01"),
        dict(idrec="3", kind="rod", status="Proposed"),
        dict(idrec="4", kind="perforation", quantity=48),
        dict(idrec="5", kind="setting", remark="convert to plunger"),
        dict(idrec="6", kind="rod", well_id="d2"),
        dict(idrec="7", kind="setting", category="GasLift", well_id="d2"),
        well_id="d",
    )
    assert_rows(
        mart("well_equipment"),
        "tubing_in_hole long, rods_in_hole long, shots long, lift_type string, lift_source string",
        (1, 0, 48, "ESP", "equipment"),
        (0, 1, 0, "Gas Lift", "method"),
    )


def test_owner_directory_prefers_company_address(sources, mart):
    # These people and companies are fictional.
    records = {
        ("c1", "crm_company"): dict(NAME="Oak Trust LLC", CITY="Corvale"),
        ("c2", "crm_company"): dict(NAME="Elm Estate"),
        ("p1", "crm_contact"): dict(
            FIRSTNAME="Ann",
            LASTNAME="Oak",
            CITY="Home",
            STATE="TX",
            ASSOCIATEDCOMPANYID="c1",
        ),
        ("p2", "crm_contact"): dict(
            FIRSTNAME="Bo", LASTNAME=" ", EMAIL="bo@example.com"
        ),
    }
    rows = [
        dict(record_id=key, kind=kind, properties=json.dumps(fields))
        for (key, kind), fields in records.items()
    ]
    sources.land(OUTSIDE_RECORDS, *rows)
    assert_rows(
        mart("crm_owner_directory"),
        "owner_source string, full_name string, city string, state string, legal_form string",
        ("contact", "Ann Oak", "Corvale", "TX", "LLC"),
        ("contact", "bo@example.com", None, None, None),
        ("company_only", "Elm Estate", None, None, "Estate"),
    )


def test_gas_contracts_and_consumables(sources, well, mart):
    def make_material(record_id, name, mass):
        fields = dict(api_14="42001123450000", type_name=name, mass_lb=mass)
        return dict(record_id=record_id, kind="peer_material", peer_material=fields)

    term = dict(start_date=date(2025, 6, 1), end_date=date(2025, 7, 1))
    settlement = dict(
        contract_id="k", inlet_mcf=70.0, net_value=100.0, fees=10.0, taxes=5.0
    )
    sources.land(
        OUTSIDE_RECORDS,
        dict(record_id="k", kind="gas_contract", gas_contract=term),
        dict(
            record_id="over",
            kind="gas_contract",
            gas_contract=term | dict(end_date=date(2025, 6, 30)),
        ),
        dict(record_id="s", kind="gas_statement", gas_statement=settlement),
        make_material("m1", "White Sand", 3000.0),
        make_material("m2", "PROPPANT", 500.0),
        make_material("m3", "Biocide", None),
    )
    schema = "term_days int, is_in_force boolean, statements long, inlet_mcf double"
    assert_rows(mart("gas_contracts"), schema, (30, True, 1, 70), (29, False, 0, None))
    schema = "purpose string, line_items long, lb_per_ft double"
    assert_rows(mart("benchmark_consumables"), schema, ("Proppant", 2, 3.5))


def test_ownership_changes_between_consecutive_decks(sources, mart):
    sources.land(DECK_RECORDS, dict(node_id=1, kind="set", well_id="w"))
    deck_dates = {
        10: "2024-01-01",
        11: "2024-06-01",
        12: "2024-06-01",
        13: "2024-06-01",
        14: "2025-01-01",
        15: None,
    }
    deck_rows = [
        dict(node_id=n, effective_date=effective_date)
        for n, effective_date in deck_dates.items()
    ]
    sources.land(DECK_RECORDS, *deck_rows, kind="deck", parent_id=1)
    revisions = {
        20: (10, 1),
        21: (11, 9),
        22: (12, 2),
        23: (12, None),
        24: (14, 1),
        25: (15, 1),
    }
    shares_by_revision = {
        20: [(1, 0.1), (1, 0.2), (2, 0.3), (3, 0.3), (4, 0.1), (None, None)],
        22: [(1, 0.3), (2, 0.4), (3, 0.1), (5, 0.2), (None, 0.0)],
        **dict.fromkeys([21, 23, 25], [(9, 1.0)]),
    }
    sources.land(
        DECK_RECORDS,
        *(
            dict(node_id=n, kind="revision", parent_id=deck, revision_number=r)
            for n, (deck, r) in revisions.items()
        ),
        *(
            dict(
                node_id=10 * revision + n,
                parent_id=revision,
                owner_id=owner,
                decimal_interest=share,
            )
            for revision, owner_shares in shares_by_revision.items()
            for n, (owner, share) in enumerate(owner_shares)
        ),
        dict(node_id=99, parent_id=24, owner_id=1, decimal_interest=1.0, is_memo=True),
        kind="participant",
    )
    opening_shares = {1: 0.3, 2: 0.3, 3: 0.3, 4: 0.1, None: 0.0}
    latest_shares = dict(shares_by_revision[22])
    assert_rows(
        mart("ownership_changes"),
        "effective_date date, owner_id long, prior_interest double, new_interest double, change_type string,"
        " deck_total double",
        *(
            ("2024-01-01", owner, None, share, "opening", 1.0)
            for owner, share in opening_shares.items()
        ),
        ("2024-06-01", 2, 0.3, 0.4, "increased", 1.0),
        ("2024-06-01", 3, 0.3, 0.1, "decreased", 1.0),
        ("2024-06-01", 4, 0.1, None, "left", 1.0),
        ("2024-06-01", 5, None, 0.2, "joined", 1.0),
        *(
            ("2025-01-01", owner, share, None, "left", 0.0)
            for owner, share in latest_shares.items()
        ),
    )
