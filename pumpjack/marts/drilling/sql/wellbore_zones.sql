-- uses: drilling_with_eids, live_drilling
SELECT r.idrec, r.kind, r.name, eid, if(r.kind = 'zone', r.parent_id, r.idrec) AS wellbore_id,
    coalesce(list_filter(['Horizontal', 'Directional', 'Vertical'], lambda shape: lower(shape) IN lower(b.category))[1],
        b.category) AS profile,
    b.depth_m / 0.3048 AS depth_ft,
    (r.kind = 'zone' AND (r.ended_at IS NOT NULL OR r.status ILIKE '%abandon%')) IS TRUE AS is_abandoned
FROM drilling_with_eids r
LEFT JOIN live_drilling b ON b.kind = 'wellbore' AND b.idrec = if(r.kind = 'zone', r.parent_id, r.idrec)
WHERE r.kind IN ('wellbore', 'zone')
