-- uses: live_ledger, live_masters, chart_of_accounts
WITH posted AS (
    SELECT company_id, account_id, date_trunc('month', journal_date)::DATE AS journal_month, gl_id, net_value
    FROM live_ledger WHERE is_posted),
idle AS (
    SELECT company_id, account_id,
        unnest(generate_series(min(journal_month), DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS journal_month
    FROM posted GROUP BY company_id, account_id),
months AS (
    SELECT company_id, account_id, journal_month, count(gl_id) AS line_count,
        sum(if(net_value > 0, net_value, 0)) AS debits, sum(if(net_value < 0, -net_value, 0)) AS credits
    FROM (FROM posted UNION ALL BY NAME FROM idle) GROUP BY ALL)
SELECT company_id, account_id, journal_month, c.code AS company_code, a.main_account, a.sub_account, account_class,
    line_count,
    if(journal_month IS NULL, 0, coalesce(sum(debits - credits) OVER (
        PARTITION BY company_id, account_id ORDER BY journal_month NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS opening_balance,
    debits, credits, opening_balance + debits - credits AS closing_balance
FROM months
LEFT JOIN live_masters c ON c.kind = 'company' AND c.master_id = company_id
LEFT JOIN chart_of_accounts a USING (account_id)
