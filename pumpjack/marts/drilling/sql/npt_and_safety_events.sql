-- uses: drilling_with_eids
SELECT idrec, replace(kind, 'safety_', '') AS event_type, job_id, eid, category, started_at::DATE AS event_date,
    if(kind = 'safety_check', NULL, duration * 24) AS hours, if(kind = 'safety_check', NULL, cost) AS cost,
    kind = 'npt' AND is_excluded IS NOT TRUE AS is_countable_npt
FROM drilling_with_eids
WHERE kind IN ('npt', 'safety_check', 'safety_incident')
