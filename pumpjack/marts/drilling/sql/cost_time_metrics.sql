-- uses: drilling_jobs, drilling_costs, drilling_time, job_plan_variance
WITH grouped AS (SELECT *, dense_rank() OVER (ORDER BY category, rig_name) AS g FROM drilling_jobs)
SELECT category AS job_category, rig_name, jobs, feet AS drilled_ft, total_cost, coalesce(vendors, 0) AS vendor_count,
    total_cost / nullif(cost_days, 0) AS cost_per_day, total_cost / nullif(feet, 0) AS cost_per_ft,
    npt_share, phases_on_plan
FROM (SELECT g, category, rig_name, count(*) AS jobs, sum(drilled_ft) AS feet FROM grouped GROUP BY ALL)
LEFT JOIN (
    SELECT g, sum(cost) AS total_cost, count(DISTINCT vendor_name) AS vendors, count(DISTINCT report_date) AS cost_days
    FROM drilling_costs JOIN grouped USING (job_id) GROUP BY g) USING (g)
LEFT JOIN (
    SELECT g, sum(problem_hours) / nullif(sum(hours), 0) AS npt_share
    FROM drilling_time JOIN grouped USING (job_id) GROUP BY g) USING (g)
LEFT JOIN (
    SELECT g, count(*) FILTER (overrun <= 0) / nullif(count(overrun), 0) AS phases_on_plan
    FROM job_plan_variance JOIN grouped USING (job_id) WHERE kind = 'phase' GROUP BY g) USING (g)
