-- uses: drilling_jobs, job_plan_variance, drilling_costs, drilling_time, npt_and_safety_events
SELECT job_id, eid, category, rig_name, started_at::DATE AS start_date, ended_at::DATE AS end_date, duration_days,
    (SELECT sum(planned) FROM job_plan_variance f WHERE f.job_id = j.job_id AND kind = 'budget') AS total_budget,
    (SELECT sum(cost) FROM drilling_costs f WHERE f.job_id = j.job_id) AS total_cost,
    (SELECT sum(hours) FROM drilling_time f WHERE f.job_id = j.job_id) AS logged_hours,
    (SELECT sum(hours) FROM npt_and_safety_events f WHERE f.job_id = j.job_id AND is_countable_npt)
        AS countable_npt_hours,
    CASE WHEN duration_days > 0 THEN duration_days * 1440 / nullif(drilled_ft, 0) END AS minutes_per_ft
FROM drilling_jobs j
WHERE start_date > DATE '2022-12-31'
