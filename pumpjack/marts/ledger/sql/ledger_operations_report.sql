-- uses: ledger_details, operating_statement_lines
SELECT gl_id, journal_date, main_account || '-' || sub_account AS combined_account, category, net_value,
    CASE WHEN category = 'Capital Expenses' THEN net_value END AS capital_amount, -net_volume AS net_volume_signed,
    CASE WHEN main_account = '703' THEN (-net_volume)::DOUBLE / 42 END AS ngl_bbl,
    if(accrual_month IS NULL, 'UNCLOSED', 'CLOSED') AS closed,
    coalesce(company_code || '-' || well_code, company_code, well_code) AS asset_well_key
FROM ledger_details SEMI JOIN operating_statement_lines USING (gl_id)
WHERE journal_date > DATE '2022-12-31'
