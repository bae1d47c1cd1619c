-- uses: live_drilling
WITH
    reports AS (
        SELECT idrec AS report_id, job_id, report_number, started_at::DATE AS report_date,
            row_number() OVER (PARTITION BY job_id, report_date ORDER BY report_number DESC NULLS LAST, idrec DESC) = 1
                AS closes_day
        FROM live_drilling WHERE kind = 'report'),
    entries AS (
        SELECT *, CASE WHEN kind = 'cost' OR (kind = 'time_log' AND parent_id IS NOT NULL) THEN 'id'
            WHEN report_number IS NOT NULL THEN 'number' ELSE 'date' END AS tier
        FROM live_drilling
        WHERE kind IN ('cost', 'npt', 'safety_check', 'safety_incident')
            OR (kind = 'time_log' AND is_excluded IS NOT TRUE AND coalesce(duration, 0) BETWEEN -1 AND 1)),
    attached AS (
        SELECT report_id, e.* FROM entries e JOIN reports r ON tier = 'id' AND parent_id = report_id
        UNION ALL
        SELECT report_id, e.* FROM entries e
        JOIN reports r ON tier = 'number' AND e.job_id = r.job_id AND e.report_number = r.report_number
        UNION ALL
        SELECT report_id, e.* FROM entries e
        JOIN reports r ON tier = 'date' AND e.job_id = r.job_id AND started_at::DATE = report_date AND closes_day)
SELECT report_id, r.job_id, report_date,
    count(*) FILTER (kind = 'cost') AS cost_lines, coalesce(sum(cost) FILTER (kind = 'cost'), 0) AS cost,
    count(*) FILTER (kind = 'time_log') AS time_logs,
    coalesce(sum(duration * 24) FILTER (kind = 'time_log'), 0) AS logged_hours,
    count(*) FILTER (kind = 'npt') AS npt_events, coalesce(sum(duration * 24) FILTER (kind = 'npt'), 0) AS npt_hours,
    count(*) FILTER (kind = 'safety_check') AS safety_checks,
    count(*) FILTER (kind = 'safety_incident') AS safety_incidents,
    count(*) FILTER (kind = 'time_log' AND tier = 'number') > 0 AS used_number_fallback,
    count(*) FILTER (kind = 'time_log' AND tier = 'date') > 0 AS used_date_fallback
FROM reports r LEFT JOIN attached USING (report_id)
GROUP BY report_id, r.job_id, report_date
