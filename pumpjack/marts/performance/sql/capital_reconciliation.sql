-- uses: drilling_costs, ledger_details
SELECT eid, cost_month, coalesce(estimate, 0) AS field_estimate, coalesce(booked, 0) AS booked_capital,
    round(booked_capital::DOUBLE - field_estimate, 2) AS difference,
    CASE WHEN f.eid IS NULL THEN 'ledger_only' WHEN l.eid IS NULL THEN 'field_only' ELSE 'both' END AS side
FROM (
    SELECT eid, date_trunc('month', report_date)::DATE AS cost_month, sum(cost) AS estimate
    FROM drilling_costs GROUP BY ALL) f
FULL JOIN (
    SELECT right(well_code, 6) AS eid, journal_month AS cost_month, sum(gross_value) AS booked
    FROM ledger_details WHERE is_posted AND category = 'Capital Expenses' AND length(well_code) >= 6
    GROUP BY ALL) l USING (eid, cost_month)
WHERE eid IS NOT NULL AND cost_month IS NOT NULL
