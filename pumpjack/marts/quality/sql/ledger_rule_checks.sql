-- uses: live_ledger
WITH rules AS (
    SELECT unnest(['company_id_not_null', 'account_id_not_null', 'journal_date_not_null', 'source_module_not_null',
        'source_module_accepted', 'description_length', 'posted_has_time']) AS rule, unnest(range(1, 8)) AS place)
SELECT rule, count(gl_id) AS checked_rows, count(*) FILTER (fails[place]) AS failing_rows,
    min(gl_id) FILTER (fails[place]) AS first_failing_id, failing_rows = 0 AS passed
FROM rules
LEFT JOIN (
    SELECT gl_id, [company_id IS NULL, account_id IS NULL, journal_date IS NULL, source_module IS NULL,
        source_module NOT IN ('GL', 'AP', 'Revenue', 'AR'), length(description) > 1000,
        is_posted AND posted_at IS NULL] AS fails
    FROM live_ledger) ON true
GROUP BY rule
