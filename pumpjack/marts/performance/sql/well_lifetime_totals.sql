-- uses: well_classes, production_daily, production_monthly, operating_statement_monthly
-- uses: drilling_summary, completion_summary, downtime_events
SELECT * FROM (SELECT eid, basin FROM well_classes)
LEFT JOIN (
    SELECT eid, sum(oil_bbl) AS cumulative_oil_bbl, sum(gas_mcf) AS cumulative_gas_mcf,
        sum(water_bbl) AS cumulative_water_bbl, min(production_month) FILTER (gross_boe > 0) AS first_production_month,
        max(production_month) AS latest_production_month
    FROM production_monthly GROUP BY eid) USING (eid)
LEFT JOIN (
    SELECT eid, sum(operating_expense) AS operating_expense, count(*) AS statement_months
    FROM operating_statement_monthly GROUP BY eid) USING (eid)
LEFT JOIN (SELECT eid, job_count AS drilling_job_count, drilling_hours, npt_hours FROM drilling_summary) USING (eid)
LEFT JOIN (
    SELECT eid, job_count AS stimulation_job_count, stages, proppant_lb, fluid_bbl, treated_ft
    FROM completion_summary) USING (eid)
LEFT JOIN (SELECT eid, count(*) AS downtime_event_count FROM downtime_events GROUP BY eid) USING (eid)
LEFT JOIN (
    SELECT eid, max(production_date) AS last_record_date,
        avg(gas_mcf) FILTER (production_date >= DATE '2025-06-01') AS gas_mcf_30d
    FROM production_daily GROUP BY eid) USING (eid)
