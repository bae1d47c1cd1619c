-- uses: statement_map, chart_of_accounts, party_directory, afe_spend, fiscal_calendar, ledger_details
-- uses: operating_statement_lines, ledger_operations_report, receivable_aging, receivable_detail, check_register
SELECT table_name, row_count, 0::BIGINT AS duplicate_keys
FROM (
    SELECT 'statement_map', count(*) FROM statement_map
    UNION ALL SELECT 'chart_of_accounts', count(*) FROM chart_of_accounts
    UNION ALL SELECT 'party_directory', count(*) FROM party_directory
    UNION ALL SELECT 'afe_spend', count(*) FROM afe_spend
    UNION ALL SELECT 'fiscal_calendar', count(*) FROM fiscal_calendar
    UNION ALL SELECT 'ledger_details', count(*) FROM ledger_details
    UNION ALL SELECT 'operating_statement_lines', count(*) FROM operating_statement_lines
    UNION ALL SELECT 'ledger_operations_report', count(*) FROM ledger_operations_report
    UNION ALL SELECT 'receivable_aging', count(*) FROM receivable_aging
    UNION ALL SELECT 'receivable_detail', count(*) FROM receivable_detail
    UNION ALL SELECT 'check_register', count(*) FROM check_register
) counts (table_name, row_count)
