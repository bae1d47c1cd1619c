-- uses: drilling_time, drilling_jobs
SELECT category AS job_category, activity, count(*) AS time_logs, sum(hours) AS logged_hours,
    sum(hours - coalesce(problem_hours, 0)) AS productive_hours, sum(problem_hours) / nullif(sum(hours), 0) AS npt_share
FROM drilling_time LEFT JOIN drilling_jobs USING (job_id)
GROUP BY ALL
