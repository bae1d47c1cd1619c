-- uses: ledger_details, live_ledger, chart_of_accounts
SELECT gl_id, company_code, well_code, location_type, journal_month, d.category, report_header,
    if(is_subtraction, -d.gross_value, d.gross_value) AS signed_gross_value,
    if(is_subtraction, -d.net_value, d.net_value) AS signed_net_value,
    if(is_subtraction, -d.gross_volume, d.gross_volume) AS signed_gross_volume,
    if(is_subtraction, -d.net_volume, d.net_volume) AS signed_net_volume
FROM ledger_details d JOIN live_ledger USING (gl_id) JOIN chart_of_accounts USING (account_id)
WHERE d.is_posted AND is_statement_account
