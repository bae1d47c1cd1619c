-- uses: drilling_with_eids, live_drilling
SELECT j.idrec AS job_id, eid, j.category, r.name AS rig_name, j.started_at, j.ended_at,
    j.ended_at IS NULL AS is_active, (epoch_us(j.ended_at) - epoch_us(j.started_at)) / 86400e6 AS duration_days,
    j.depth_m / 0.3048 AS drilled_ft
FROM drilling_with_eids j LEFT JOIN live_drilling r ON r.kind = 'rig' AND r.job_id = j.idrec
WHERE j.kind = 'job'
QUALIFY row_number() OVER (
    PARTITION BY j.idrec ORDER BY r.ended_at DESC NULLS LAST, r.started_at DESC NULLS LAST, r.idrec DESC) = 1
