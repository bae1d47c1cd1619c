-- uses: live_drilling, drilling_jobs
SELECT idrec, kind, job_id, eid, if(kind = 'phase', p.category, name) AS label,
    if(kind = 'phase', duration, budget) AS planned,
    if(kind = 'phase', (epoch_us(p.ended_at) - epoch_us(p.started_at)) / 86400e6, cost) AS actual,
    actual - planned AS overrun, if(kind = 'phase', p.started_at IS NOT NULL, cost IS NOT NULL) AS is_realized,
    (overrun > 0) IS TRUE AS is_over_plan
FROM live_drilling p LEFT JOIN drilling_jobs USING (job_id)
WHERE kind IN ('phase', 'budget')
