-- uses: drilling_with_eids, live_drilling
SELECT t.idrec, t.parent_id AS survey_id, s.parent_id AS wellbore_id, b.name AS wellbore_name, eid,
    coalesce(t.started_at, s.started_at)::DATE AS survey_date, t.depth_m / 0.3048 AS depth_ft,
    row_number() OVER (PARTITION BY t.parent_id ORDER BY t.depth_m DESC NULLS LAST, t.idrec DESC) = 1 AS is_deepest
FROM drilling_with_eids t
LEFT JOIN live_drilling s ON s.kind = 'survey' AND s.idrec = t.parent_id
LEFT JOIN live_drilling b ON b.kind = 'wellbore' AND b.idrec = s.parent_id
WHERE t.kind = 'station'
