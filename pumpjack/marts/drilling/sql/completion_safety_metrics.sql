-- uses: drilling_jobs, job_plan_variance, stimulations, live_drilling
WITH grouped AS (SELECT *, dense_rank() OVER (ORDER BY category, year(started_at)) AS g FROM drilling_jobs)
SELECT job_category, start_year, over_budget_rate, stages, proppant_tons, cost_per_stage,
    coalesce(events, 0) AS safety_events, incidents / events AS incident_rate, lost_time / events AS lost_time_rate
FROM (SELECT DISTINCT g, category AS job_category, year(started_at)::INT AS start_year FROM grouped)
LEFT JOIN (
    SELECT g, count(*) FILTER (is_over_plan) / nullif(count(overrun), 0) AS over_budget_rate
    FROM job_plan_variance JOIN grouped USING (job_id) WHERE kind = 'budget' GROUP BY g) USING (g)
LEFT JOIN (
    SELECT g, sum(s.stages)::BIGINT AS stages, sum(proppant_lb) / 2000 AS proppant_tons,
        avg(cost / nullif(s.stages, 0)) AS cost_per_stage
    FROM stimulations s JOIN grouped USING (job_id) GROUP BY g) USING (g)
LEFT JOIN (
    SELECT g, count(*) AS events, count(*) FILTER (kind = 'safety_incident') AS incidents,
        count(*) FILTER (kind = 'safety_incident' AND duration > 0) AS lost_time
    FROM live_drilling JOIN grouped USING (job_id) WHERE kind IN ('safety_check', 'safety_incident') GROUP BY g) USING (g)
