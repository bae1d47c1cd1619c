"""The replicated source tables and their declared schemas."""

from pumpjack.sources.feed import Feed

LEDGER_LINES = Feed(
    "ledger_lines",
    id="gl_id",
    marker="op",
    schema="""
        gl_id bigint, voucher_id bigint, company_id bigint, account_id bigint, afe_id bigint, well_id string,
        location_company_id bigint, location_owner_id bigint, location_purchaser_id bigint,
        location_vendor_id bigint, location_well_id string,
        entity_company_id bigint, entity_owner_id bigint, entity_purchaser_id bigint, entity_vendor_id bigint,
        deck_revision_id bigint, allocation_parent_id bigint,
        journal_date date, accrual_date date, cash_date date, posted_at timestamp_ntz,
        source_module string, description string, currency_id string,
        gross_value decimal(19,4), net_value decimal(19,4), gross_volume decimal(19,4), net_volume decimal(19,4),
        is_posted boolean, op string, synced_at timestamp_ntz
    """,
)

LEDGER_MASTERS = Feed(
    "ledger_masters",
    id="master_id",
    marker=None,
    schema="""
        master_id bigint, kind string, code string, name string, main_account string, sub_account string,
        type_code string, is_active boolean, is_held boolean, close_date date, completion_date date
    """,
)

MASTER_CHANGES = Feed(
    "master_changes",
    id="master_id",
    marker=None,
    schema=f"{LEDGER_MASTERS.schema}, is_deleted boolean",
)

STATEMENT_SHEET = Feed(
    "statement_sheet",
    id="sheet_row",
    marker=None,
    schema="""
        sheet_row bigint, line string, report_header string, account string, key_sort string, name string,
        value_type string, logic string
    """,
)

SUBLEDGER_LINES = Feed(
    "subledger_lines",
    id="line_id",
    marker="op",
    schema="""
        line_id bigint, kind string, invoice_id bigint, check_id bigint, voucher_id bigint, target_voucher_id bigint,
        company_id bigint, party_id bigint, purchaser_id bigint, account_id bigint, afe_id bigint, well_id string,
        product string, type_code int, status_code int, entry_date date, due_date date, voided_date date,
        amount decimal(18,2), discount decimal(18,2), withholding decimal(18,2), decimal_interest double,
        is_posted boolean, is_system boolean, is_reconciled boolean, op string, synced_at timestamp_ntz
    """,
)

DECK_RECORDS = Feed(
    "deck_records",
    id="node_id",
    marker="op",
    schema="""
        node_id bigint, kind string, parent_id bigint, deck_type string, well_id string, product string, code string,
        effective_date date, close_date date, revision_number int, revision_state int, is_imported boolean,
        owner_id bigint, company_id bigint, interest_type int, decimal_interest double, is_memo boolean,
        op string, synced_at timestamp_ntz
    """,
)

WELL_RECORDS = Feed(
    "well_records",
    id="record_id",
    marker="is_deleted",
    schema="""
        record_id string, kind string, well_code string, eid string, api_10 string, api_14 string, well_name string,
        record_type string, sub_type string, state string, county string, status string, configuration string,
        lift_method string, operator_name string, asset_company string, is_operated boolean,
        latitude double, longitude double, lateral_ft double, vertical_ft double, measured_ft double, stages int,
        first_year_oil_bbl double, cumulative_boe double,
        spud_date date, completion_date date, first_production_date date, drilling_id string,
        user_fields array<struct<name string, value string, set_at timestamp_ntz>>,
        is_deleted boolean, synced_at timestamp_ntz
    """,
)

ALLOCATIONS = Feed(
    "allocations",
    id="idrec",
    marker="is_deleted",
    schema="""
        idrec string, idrecunit string, idrecdowntime string, dttm timestamp_ntz, durdown double,
        volprodallocoil double, volprodalloccond double, volprodallocngl double, volprodallocgas double,
        volprodallocwater double, volnewprodallochcliq double, volnewprodallocgas double,
        voldifftargethcliq double, voldifftargetgas double, voldispsalegas double,
        nrihcliq double, nrigas double, densityalloc double, is_deleted boolean, synced_at timestamp_ntz
    """,
)

UNIT_ENTRIES = Feed(
    "unit_entries",
    id="idrec",
    marker="is_deleted",
    schema="""
        idrec string, kind string, idrecparent string, name string, entry_type string,
        dttm timestamp_ntz, dttm_end timestamp_ntz, code_1 string, code_2 string, code_3 string,
        duration double, duration_total double, oil double, gas double, water double, opening double, closing double,
        pressure double, temperature double, cycles int, remark string, is_deleted boolean, synced_at timestamp_ntz
    """,
)

FIELD_RECORDS = Feed(
    "field_records",
    id="record_id",
    marker="is_deleted",
    schema="""
        record_id bigint, kind string, object_type int, object_id bigint, name string,
        completion_id bigint, route_id bigint, grain string, record_date date, code int,
        oil_bbl double, gas_mcf double, ngl_bbl double, water_bbl double, begin_oil_bbl double, begin_water_bbl double,
        time_on double, time_idle double, start_date string, start_time string, end_date string, end_time string,
        is_deleted boolean, synced_at timestamp_ntz
    """,
)

DRILLING_RECORDS = Feed(
    "drilling_records",
    id="idrec",
    marker="is_deleted",
    schema="""
        idrec string, kind string, well_id string, job_id string, parent_id string, report_number int,
        started_at timestamp_ntz, ended_at timestamp_ntz, category string, name string, status string,
        cost double, budget double, duration double, problem_duration double, depth_m double, quantity int,
        mass_kg double, volume_m3 double, is_excluded boolean, remark string,
        is_deleted boolean, synced_at timestamp_ntz
    """,
)

PLANNING_DOCS = Feed(
    "planning_docs",
    id="doc_id",
    marker="is_deleted",
    documents=("body",),
    schema="""
        doc_id string, kind string, well_id string, project_id string, run_id string, run_name string,
        run_at timestamp_ntz, phase string, forecast_type string, status string, frequency string,
        is_forecasted boolean, body string, parent_id string,
        econ struct<
            month date, gross_boe double, wi_oil double, wi_gas double, net_gas_mcf double,
            oil_revenue double, gas_revenue double, ngl_revenue double, condensate_revenue double,
            oil_expense double, oil_processing double, gas_expense double, ngl_expense double,
            condensate_expense double, water_disposal double, ad_valorem_tax double, severance_tax double,
            condensate_severance double, fixed_total double, capex double, fixed_items array<double>
        >,
        is_deleted boolean, synced_at timestamp_ntz
    """,
)

OUTSIDE_RECORDS = Feed(
    "outside_records",
    id="record_id",
    marker="is_deleted",
    documents=("properties",),
    schema="""
        record_id string, kind string,
        gas_contract struct<business_unit string, start_date date, end_date date>,
        gas_statement struct<
            contract_id string, meter_number string, production_date date, inlet_mcf double,
            allocated_residue_mcf double, settled_residue_mcf double,
            allocated_gallons struct<c2 double, c3 double, ic4 double, nc4 double, c5_plus double, condensate double>,
            settled_gallons struct<c2 double, c3 double, ic4 double, nc4 double, c5_plus double, condensate double>,
            net_value double, fees double, taxes double
        >,
        price_quote struct<
            index_code string, product_type string, quoted_at timestamp_ntz, delivery_date date, price double
        >,
        peer_month struct<
            api_14 string, month date, producing_days int,
            liquids_bbl double, gas_mcf double, water_bbl double, flared_mcf double
        >,
        peer_material struct<
            api_14 string, type_name string, size_text string,
            depth_ft double, cement_top_ft double, sacks double, mass_lb double
        >,
        properties string, is_deleted boolean, synced_at timestamp_ntz
    """,
)

CHANGE_FEEDS = (
    LEDGER_LINES,
    SUBLEDGER_LINES,
    DECK_RECORDS,
    WELL_RECORDS,
    ALLOCATIONS,
    UNIT_ENTRIES,
    FIELD_RECORDS,
    DRILLING_RECORDS,
    PLANNING_DOCS,
    OUTSIDE_RECORDS,
)
