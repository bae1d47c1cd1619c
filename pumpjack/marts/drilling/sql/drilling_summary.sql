-- uses: drilling_costs, drilling_time, drilling_jobs, npt_and_safety_events
SELECT eid, coalesce(jobs, 0) AS job_count, coalesce(spent, 0) AS drilling_cost, coalesce(worked, 0) AS drilling_hours,
    coalesce(lost, 0) AS npt_hours,
    CASE WHEN abs(drilling_hours) > 0.000001 THEN least(npt_hours / drilling_hours, 1) END AS npt_share,
    npt_hours - drilling_hours > 0.000001 AS is_npt_anomaly
FROM (SELECT eid, count(DISTINCT job_id) AS jobs, sum(cost) AS spent FROM drilling_costs GROUP BY eid)
FULL JOIN (
    SELECT eid, sum(hours) AS worked FROM drilling_time
    WHERE job_id IN (SELECT job_id FROM drilling_jobs WHERE category = 'Drilling') GROUP BY eid) USING (eid)
FULL JOIN (SELECT eid, sum(hours) AS lost FROM npt_and_safety_events WHERE is_countable_npt GROUP BY eid) USING (eid)
WHERE eid IS NOT NULL
