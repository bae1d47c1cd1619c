-- uses: drilling_jobs, golden_wells, drilling_costs, drilling_time, npt_and_safety_events, stimulations
SELECT state, j.category AS job_category, count(is_job) AS jobs, sum(spent) AS total_cost,
    sum(spent) / nullif(sum(f.drilled_ft), 0) AS cost_per_ft, sum(lost) / nullif(sum(worked), 0) AS npt_share,
    sum(cost) FILTER (event_type = 'npt') AS npt_cost, sum(proppant_lb) / 2000 AS proppant_tons,
    avg((event_type = 'incident')::INT) FILTER (event_type <> 'npt') AS incident_rate
FROM (
    SELECT job_id, eid, true AS is_job, drilled_ft FROM drilling_jobs
    UNION ALL BY NAME SELECT job_id, eid, cost AS spent FROM drilling_costs
    UNION ALL BY NAME SELECT job_id, eid, problem_hours AS lost, hours AS worked FROM drilling_time
    UNION ALL BY NAME SELECT job_id, eid, event_type, cost FROM npt_and_safety_events
    UNION ALL BY NAME SELECT job_id, eid, proppant_lb FROM stimulations) f
LEFT JOIN golden_wells USING (eid)
LEFT JOIN drilling_jobs j USING (job_id)
WHERE j.category IN ('Drilling', 'Completion', 'Workover')
GROUP BY state, j.category
