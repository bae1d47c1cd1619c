-- uses: drilling_with_eids, live_drilling
SELECT t.idrec, t.job_id, eid, t.category AS activity, coalesce(r.started_at, t.started_at)::DATE AS report_date,
    r.idrec IS NULL AS is_date_inferred, t.duration * 24 AS hours, t.problem_duration * 24 AS problem_hours
FROM drilling_with_eids t LEFT JOIN live_drilling r ON r.kind = 'report' AND r.idrec = t.parent_id
WHERE t.kind = 'time_log' AND t.is_excluded IS NOT TRUE
