-- uses: live_entries, unit_headers
SELECT r.idrec, r.kind AS lift_type, l.idrecparent AS completion_id, unit_id, eid, r.dttm::DATE AS reading_date,
    r.pressure / 6.894757 AS pressure_psi, r.cycles
FROM live_entries r
JOIN live_entries l ON l.kind = 'lift' AND l.idrec = r.idrecparent
LEFT JOIN unit_headers ON header_kind = 'completion' AND header_id = l.idrecparent
WHERE r.kind IN ('plunger', 'rod_pump') AND lower(r.remark) IS DISTINCT FROM 'seed record'
