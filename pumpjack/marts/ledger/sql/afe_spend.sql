-- uses: live_masters, live_ledger, chart_of_accounts
WITH classes (type_code, impact, intensity) AS (VALUES
    ('EXP_WO', 'EXPENSE', 'Low Capital'), ('CAP_WO', 'CAPITAL', 'Medium Capital'),
    ('CAP_FAC', 'CAPITAL', 'Medium Capital'), ('CAP_MID', 'CAPITAL', 'Medium Capital'),
    ('CAP_DRL_CPL_FAC', 'CAPITAL', 'High Capital'), ('CAP_DRL_CPL_FAC_PRD', 'CAPITAL', 'High Capital'),
    ('PA', 'ABANDONMENT', 'Minimal Capital'), ('REG_ENV', 'REGULATORY', 'Minimal Capital'))
SELECT master_id AS afe_id, code AS afe_code, coalesce(impact, 'OTHER') AS impact,
    coalesce(intensity, 'Unknown') AS intensity,
    if(completion_date IS NULL, if(close_date IS NULL, 'Active', 'Closed'), 'Completed') AS status,
    count(gl_id) AS line_count, coalesce(sum(net_value), 0) AS net_spend
FROM live_masters
LEFT JOIN classes USING (type_code)
LEFT JOIN (FROM live_ledger JOIN chart_of_accounts USING (account_id) WHERE is_posted AND is_statement_account) g
    ON g.afe_id = master_id
WHERE kind = 'afe'
GROUP BY ALL
