-- uses: live_ledger, live_masters, live_drilling, chart_of_accounts
WITH charged AS (
    SELECT code AS afe_code, date_trunc('month', journal_date)::DATE AS journal_month, gross_value
    FROM live_ledger
    JOIN chart_of_accounts USING (account_id)
    JOIN live_masters ON master_id = afe_id AND kind = 'afe'
    WHERE is_posted AND is_statement_account AND code IS NOT NULL),
planned AS (
    SELECT name AS afe_code, count(DISTINCT job_id) AS n_jobs, sum(budget) AS budget, sum(cost) AS field_estimate
    FROM live_drilling WHERE kind = 'budget' AND name IS NOT NULL GROUP BY name),
months AS (
    SELECT afe_code, journal_month, coalesce(sum(gross_value), 0) AS booked
    FROM (FROM charged UNION ALL BY NAME SELECT afe_code FROM planned ANTI JOIN charged USING (afe_code))
    GROUP BY ALL)
SELECT afe_code, journal_month, booked,
    sum(booked) OVER (PARTITION BY afe_code ORDER BY journal_month NULLS LAST) AS booked_to_date,
    coalesce(n_jobs, 0) AS jobs, budget, field_estimate,
    if(budget > 0, booked_to_date::DOUBLE / budget, NULL) AS spent_share,
    (booked_to_date::DOUBLE - budget > 0.005) IS TRUE AS is_over_budget
FROM months LEFT JOIN planned USING (afe_code)
