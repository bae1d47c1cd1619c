-- uses: drilling_jobs, golden_wells, drilling_time, drilling_costs
SELECT job_id, eid, well_name, category, started_at, (DATE '2025-07-01' - started_at::DATE)::INT AS days_open,
    last_time_log_date, last_cost_date,
    (DATE '2025-07-01' - greatest(last_time_log_date, last_cost_date))::INT AS days_since_activity,
    CASE WHEN started_at < TIMESTAMP '2023-01-01' THEN 'legacy_acquisition'
        WHEN days_since_activity IS NULL OR days_since_activity >= 30 THEN 'close_out_gap'
        ELSE 'possibly_active' END AS stale_category,
    (stale_category <> 'legacy_acquisition' AND days_open >= 90
        AND (last_time_log_date IS NULL OR last_time_log_date <= DATE '2025-06-01')) IS TRUE AS is_stale
FROM drilling_jobs
LEFT JOIN golden_wells USING (eid)
LEFT JOIN (SELECT job_id, max(report_date) AS last_time_log_date FROM drilling_time GROUP BY job_id) USING (job_id)
LEFT JOIN (SELECT job_id, max(report_date) AS last_cost_date FROM drilling_costs GROUP BY job_id) USING (job_id)
WHERE is_active
