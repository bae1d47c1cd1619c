"""End-to-end tests of every ledger table against hand-calculated results for a small ledger."""

import pytest

from pumpjack.marts.ledger import accounts, balances, details, statement
from pumpjack.marts.ledger.queries import ledger_drilldown
from pumpjack.marts.performance.comparisons import cost_versus_budget
from pumpjack.plans.lookup_loads import load_and_report, apply_master_changes
from pumpjack.plans.run import store
from pumpjack.plans.warehouse import Warehouse
from pumpjack.sources.tables import (
    DECK_RECORDS,
    DRILLING_RECORDS,
    LEDGER_LINES,
    LEDGER_MASTERS,
    MASTER_CHANGES,
    STATEMENT_SHEET,
    WELL_RECORDS,
)
from pumpjack.storage.table import read_table
from tests.support import assert_rows, to_sorted_tuples

OIL, LABOR, CASH = 10, 11, 12
MONEY = "decimal(38,4)"


@pytest.fixture(autouse=True)
def ledger(sources):
    sources.land(
        LEDGER_MASTERS,
        dict(master_id=1, kind="company", code="410", name="Parent"),
        dict(master_id=2, kind="vendor", code="V2", name=" Acme "),
        dict(master_id=3, kind="afe", code="AFE-3"),
        dict(
            master_id=OIL,
            kind="account",
            code="701 / 1",
            main_account="701",
            sub_account="1",
            type_code="R",
        ),
        dict(
            master_id=LABOR,
            kind="account",
            code="900 / 2",
            main_account="900",
            type_code="X",
        ),
        dict(
            master_id=CASH,
            kind="account",
            code="100 / 1",
            main_account="100",
            type_code="A",
        ),
    )
    sources.land(
        STATEMENT_SHEET,
        dict(
            sheet_row=1,
            report_header="OIL REVENUE",
            account="701 / 1",
            name="Oil sales",
            logic="SUBTRACT",
        ),
        dict(sheet_row=2, account="701 / 1", name="Oil barrels"),
        dict(
            sheet_row=3,
            report_header="COMPANY LABOR",
            account="900 / 2",
            name="Pumpers",
            logic="SUBTRACT",
        ),
        key_sort="FIELD",
    )
    sources.land(
        WELL_RECORDS,
        dict(
            record_id="w", kind="accounting", well_code="410100001", well_name="First"
        ),
    )
    sources.land(
        DECK_RECORDS,
        dict(node_id=1, kind="deck", effective_date="2020-01-01"),
        dict(node_id=2, kind="revision", parent_id=1),
    )
    common = dict(well_id="w", location_well_id="w", journal_date="2025-03-31")
    sources.land(
        LEDGER_LINES,
        dict(
            gl_id=1,
            account_id=OIL,
            gross_value=-100,
            net_value=-80,
            gross_volume=-2,
            deck_revision_id=2,
            **common,
        ),
        dict(
            gl_id=2,
            account_id=LABOR,
            gross_value=30,
            net_value=24,
            afe_id=3,
            description=".",
            **common,
        ),
        dict(
            gl_id=3,
            account_id=OIL,
            net_value=5,
            journal_date="2025-05-02",
            well_id="w",
            location_company_id=1,
        ),
        dict(
            gl_id=4,
            account_id=OIL,
            net_value=7,
            is_posted=None,
            description=" Draft ",
            currency_id="U",
            **common,
        ),
        dict(
            gl_id=5,
            account_id=CASH,
            net_value=9,
            voucher_id=None,
            entity_owner_id=99,
            entity_vendor_id=2,
        ),
        dict(
            gl_id=6,
            account_id=CASH,
            journal_date="2025-09-09",
            voucher_id=8,
            posted_at="2025-07-01 03:00:00",
        ),
        company_id=1,
        voucher_id=7,
        is_posted=True,
    )


def test_ledger_details_enriches_every_line(sources):
    details_df = sources.evaluate(details.ledger_details)
    assert_rows(
        details_df.where("gl_id <= 4"),
        "gl_id long, category string, afe_code string, deck_effective_date date, location_name string,"
        " description string, is_currency_defaulted boolean, gross_value decimal(19,4)",
        (1, "Revenue", None, "2020-01-01", "First", "No Description", True, -100),
        (
            2,
            "Lease Operating Expenses",
            "AFE-3",
            None,
            "First",
            "No Description",
            True,
            30,
        ),
        (3, "Revenue", None, None, "Parent", "No Description", True, 0),
        (4, "Revenue", None, None, "First", "Draft", False, 0),
    )
    assert_rows(
        details_df.where("gl_id > 4"),
        "entity_type string, entity_name string, journal_month date, posted_at_local timestamp_ntz",
        ("Owner", "Acme", None, None),
        (None, None, "2025-09-01", "2025-06-30 22:00:00"),
    )


def test_monthly_statement_includes_only_posted_lines_with_well_location(sources):
    assert_rows(
        sources.evaluate(statement.operating_statement_monthly),
        f"eid string, revenue {MONEY}, operating_expense {MONEY}, taxes {MONEY}, net_income {MONEY}, line_count long",
        ("100001", 100, -30, 0, 70, 2),
    )


def test_statement_by_line_has_four_rollup_levels(sources):
    statement_df = sources.evaluate(statement.operating_statement_by_line)
    assert_rows(
        statement_df.where("eid = '100001'"),
        "row_level string, category_order int, report_header string, line_item string, sheet_order long,"
        f" gross_value {MONEY}, gross_volume {MONEY}",
        ("line", 1, "OIL REVENUE", "Oil sales", 2, 100, 2),
        ("line", 6, "COMPANY LABOR", "Pumpers", 3, -30, 0),
        ("header", 1, "OIL REVENUE", None, 2, 100, 2),
        ("header", 6, "COMPANY LABOR", None, 3, -30, 0),
        ("category", 1, None, None, None, 100, None),
        ("category", 6, None, None, None, -30, None),
        ("total", None, None, None, None, 70, None),
    )
    assert_rows(
        statement_df.where("eid is null and row_level = 'total'"),
        f"net_value {MONEY}",
        (-5,),
    )


def test_trial_balance_carries_balances_forward_through_inactive_months(sources):
    assert_rows(
        sources.evaluate(balances.trial_balance),
        "account_class string, journal_month date, line_count long,"
        f" opening_balance {MONEY}, debits {MONEY}, credits {MONEY}, closing_balance {MONEY}",
        ("REVENUE", "2025-03-01", 1, 0, 0, 80, -80),
        ("REVENUE", "2025-04-01", 0, -80, 0, 0, -80),
        ("REVENUE", "2025-05-01", 1, -80, 5, 0, -75),
        ("REVENUE", "2025-06-01", 0, -75, 0, 0, -75),
        ("EXPENSE", "2025-03-01", 1, 0, 24, 0, 24),
        *(("EXPENSE", f"2025-0{month}-01", 0, 24, 0, 0, 24) for month in (4, 5, 6)),
        ("ASSET", "2025-09-01", 1, 0, 0, 0, 0),
        ("ASSET", None, 1, 0, 9, 0, 9),
    )


def test_drilldown_traces_amount_to_voucher_and_lines(spark, sources, output_dir):
    drilldown_df = ledger_drilldown(spark, sources.path, output_dir)
    march_oil_df = drilldown_df.where(
        "account_code = '701 / 1' and journal_month = '2025-03-01'"
    )
    schema = f"credits {MONEY}, unposted_value {MONEY}, voucher_lines long, voucher_imbalance {MONEY}"
    assert_rows(march_oil_df, schema, (80, 7, 4, -44))
    assert_rows(drilldown_df.where("voucher_id is null"), schema, (0, 0, None, None))
    lines_df = read_table(spark, f"{output_dir}/staged/ledger_lines")
    assert to_sorted_tuples(
        balances.get_drilldown_lines(lines_df, march_oil_df), "gl_id"
    ) == [(1,), (4,)]


def test_account_classes_apply_category_overrides(sources):
    assert_rows(
        sources.evaluate(
            accounts.account_classes, own_categories={"COMPANY LABOR": "G&A"}
        ),
        "account_id long, category_order int, interest_type string, commodity string, expense_class string",
        (OIL, 1, "Working Interest", "OIL", "REVENUE"),
        (LABOR, 12, "Base", "OTHER", "LOE"),
        (CASH, None, "Base", "OTHER", "OTHER"),
    )


def test_account_class_totals_reconcile_with_trial_balance(sources):
    sources.land(
        LEDGER_MASTERS,
        dict(master_id=20, name="Gathering", main_account="85"),
        dict(master_id=21, name="Fees", main_account="85"),
        dict(master_id=22, name="Swaps", main_account="310", sub_account="21"),
        kind="account",
        type_code="X",
    )
    lines = [dict(gl_id=n, account_id=n, net_value=n) for n in (20, 21, 22, 23)]
    sources.land(LEDGER_LINES, *lines, dict(gl_id=24, net_value=-3), is_posted=True)
    df = sources.evaluate(balances.ledger_by_account_class)
    assert_rows(
        df,
        "journal_month date, interest_type string, commodity_type string, expense_class string, line_count long,"
        f" debits {MONEY}, credits {MONEY}, net_value {MONEY}",
        ("2025-03-01", "Working Interest", "OIL", "REVENUE", 1, 0, 80, -80),
        ("2025-05-01", "Working Interest", "OIL", "REVENUE", 1, 5, 0, 5),
        ("2025-03-01", "Base", "OTHER", "LOE", 1, 24, 0, 24),
        ("2025-09-01", "Base", "OTHER", "OTHER", 1, 0, 0, 0),
        (None, "Base", "OTHER", "OTHER", 1, 9, 0, 9),
        (None, "Royalty Interest", "OTHER", "OPERATING", 1, 20, 0, 20),
        (None, "Deductions", "OTHER", "OPERATING", 1, 21, 0, 21),
        (None, "Hedging", "OTHER", "CAPITAL", 1, 22, 0, 22),
        (None, None, None, None, 2, 23, 3, 20),
    )
    totals = ["sum(line_count)", "sum(debits)", "sum(credits)"]
    assert (
        df.selectExpr(*totals).first()
        == sources.evaluate(balances.trial_balance).selectExpr(*totals).first()
    )


def test_cumulative_booked_costs_are_compared_with_job_budgets(sources):
    sources.land(
        LEDGER_MASTERS,
        dict(master_id=4, code="AFE-3"),
        dict(master_id=5, code=" "),
        kind="afe",
    )
    sources.land(
        LEDGER_LINES,
        dict(gl_id=7, afe_id=4, gross_value=20, journal_date="2025-04-01"),
        dict(gl_id=8, afe_id=3, gross_value="0.01"),
        dict(gl_id=9, afe_id=5, gross_value=1),
        dict(gl_id=10, afe_id=3, gross_value=1, account_id=CASH),
        account_id=LABOR,
        is_posted=True,
    )
    sources.land(
        DRILLING_RECORDS,
        dict(idrec="a", name="AFE-3", job_id="j", budget=45.0, cost=7.0),
        dict(idrec="b", name="AFE-3", job_id="j", budget=5.0),
        dict(idrec="c", name="AFE-9", budget=0.0),
        dict(idrec="d", budget=1.0),
        kind="budget",
    )
    assert_rows(
        sources.evaluate(cost_versus_budget),
        f"afe_code string, journal_month date, booked {MONEY}, booked_to_date {MONEY}, jobs long, budget double,"
        " field_estimate double, spent_share double, is_over_budget boolean",
        ("AFE-3", "2025-03-01", 30, 30, 1, 50.0, 7.0, 0.6, False),
        ("AFE-3", "2025-04-01", 20, 50, 1, 50.0, 7.0, 1.0, False),
        ("AFE-3", None, "0.01", "50.01", 1, 50.0, 7.0, 1.0002, True),
        ("AFE-9", None, 0, 0, 0, 0.0, None, None, False),
    )


def test_master_changes_reload_only_referencing_lines(spark, sources, output_dir):
    table = store(spark, sources.path, output_dir, [details.ledger_details]).table(
        details.ledger_details
    )
    sources.land(
        MASTER_CHANGES,
        dict(master_id=1, kind="company", code="410 ", name="Parent"),
        dict(master_id=3, is_deleted=True),
        dict(master_id=99, kind="owner", name="Heir"),
    )
    warehouse = Warehouse(spark, sources.path, output_dir)
    warehouse.provide(
        LEDGER_MASTERS,
        apply_master_changes(*map(warehouse.frame, [LEDGER_MASTERS, MASTER_CHANGES])),
    )
    report_df = load_and_report(
        warehouse, {details.ledger_details: "gl_id"}, ["entity_name"]
    )
    changed = to_sorted_tuples(
        report_df.where("change_type != 'unchanged'"),
        "row_id",
        "change_type",
        "entity_name",
    )
    assert changed == [("2", "updated", None), ("5", "updated", "Heir")]
    assert to_sorted_tuples(table.read_changes(table.current()), "gl_id") == [
        (2,),
        (5,),
    ]
