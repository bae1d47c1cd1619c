-- uses: golden_wells, production_daily, production_monthly, operating_statement_monthly
-- uses: drilling_summary, completion_summary, downtime_events
SELECT eid, well_name, status, cumulative_boe, peak_boe, peak_month, producing_months, revenue, net_income,
    drilling_cost, npt_share, proppant_per_ft, downtime_hours, events_12m, oil_bbl_30d, days_since_record,
    (cumulative_boe > 0) IS TRUE AS has_production, s.eid IS NOT NULL AS has_statement,
    d.eid IS NOT NULL AS has_drilling, c.eid IS NOT NULL AS has_completion, o.eid IS NOT NULL AS has_downtime
FROM golden_wells
LEFT JOIN (
    SELECT eid, sum(gross_boe) AS cumulative_boe, max(gross_boe) AS peak_boe,
        first(production_month ORDER BY gross_boe DESC, production_month DESC) AS peak_month,
        count(*) FILTER (gross_boe > 0) AS producing_months
    FROM production_monthly GROUP BY eid) USING (eid)
LEFT JOIN (
    SELECT eid, sum(revenue) AS revenue, sum(net_income) AS net_income
    FROM operating_statement_monthly GROUP BY eid) s USING (eid)
LEFT JOIN drilling_summary d USING (eid)
LEFT JOIN completion_summary c USING (eid)
LEFT JOIN (
    SELECT eid, sum(event_hours) AS downtime_hours, count(*) FILTER (event_start >= DATE '2024-07-01') AS events_12m
    FROM downtime_events GROUP BY eid) o USING (eid)
LEFT JOIN (
    SELECT eid, avg(oil_bbl) FILTER (production_date >= DATE '2025-06-01') AS oil_bbl_30d,
        (DATE '2025-07-01' - max(production_date))::INT AS days_since_record
    FROM production_daily GROUP BY eid) USING (eid)
