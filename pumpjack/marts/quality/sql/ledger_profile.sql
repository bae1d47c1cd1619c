-- uses: live_ledger
WITH findings AS (
    SELECT {'row_count': count(*), 'null_count': count(*) - count(COLUMNS(*)),
        'distinct_count': count(DISTINCT COLUMNS(*)), 'min_value': min(COLUMNS(*))::TEXT,
        'max_value': max(COLUMNS(*))::TEXT}
    FROM (SELECT journal_date, accrual_date, cash_date, source_module, currency_id, well_id, voucher_id FROM live_ledger))
SELECT column_name, unnest(finding) FROM (UNPIVOT findings ON COLUMNS(*) INTO NAME column_name VALUE finding)
