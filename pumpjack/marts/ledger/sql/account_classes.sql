-- uses: live_masters, statement_map, chart_of_accounts
WITH placed AS (
    SELECT a.*, category, m.line_number, bool_or(m.value_type = 'NET QTY AMT') OVER own AS has_volume,
        max(m.key_sort) OVER own AS key_sort, max(m.product) OVER own AS product
    FROM live_masters a
    JOIN chart_of_accounts ON account_id = master_id
    LEFT JOIN statement_map m ON m.account = a.code
    WINDOW own AS (PARTITION BY master_id)
    QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY m.report_header DESC NULLS LAST, sheet_row DESC) = 1),
-- Each type of interest in order of precedence, with the names, sub-accounts and main accounts that mean it.
interest_types (precedence, label, names, sub_accounts, main_accounts) AS (VALUES
    (1, 'Working Interest', 'wi|working', '1', NULL),
    (2, 'Overriding Royalty', 'orri|overriding', '3', NULL),
    (3, 'Royalty Interest', 'ri|royalty', '2', NULL),
    (4, 'Hedging', 'hedge', '2_%', NULL),
    (5, 'Accruals', 'accrued', '5', NULL),
    (6, 'Deductions', 'deduct', NULL, '8[4-7]'))
SELECT master_id AS account_id, code, name, (type_code IN ('R', 'X')) IS TRUE AS is_income_statement_account,
    list_position([
        'Revenue', 'Other Income', 'Production & Ad Valorem Taxes', 'Workover Expenses', 'P & A Expenses',
        'Lease Operating Expenses', 'Capital Expenses', 'Leasehold', 'Midstream', 'Inventory', 'Derivatives', 'G&A'],
        category) AS category_order,
    line_number, has_volume IS TRUE AS has_volume_line,
    coalesce((
        SELECT arg_min(label, precedence) FROM interest_types
        WHERE regexp_matches(lower(name), names) OR sub_account LIKE sub_accounts
            OR main_account SIMILAR TO main_accounts), 'Base') AS interest_type,
    coalesce(product, MAP {'701': 'OIL', '702': 'GAS', '703': 'NGL'}[main_account], 'OTHER') AS commodity,
    coalesce(
        MAP {'WORKOVER': 'WORKOVER', 'CAP PROD/WKOVR': 'WORKOVER', 'P&A': 'ABANDONMENT', 'HEDGES': 'DERIVATIVE'}[key_sort],
        if(key_sort IS NULL, NULL, MAP {'R': 'REVENUE', 'X': 'LOE'}[type_code]),
        if(main_account IN ('301', '310', '328'), 'CAPITAL', NULL),
        MAP {'R': 'REVENUE', 'X': 'OPERATING'}[type_code], 'OTHER') AS expense_class
FROM placed
