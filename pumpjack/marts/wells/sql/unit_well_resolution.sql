-- uses: live_wells, golden_wells
SELECT u.record_id AS unit_id, coalesce(own.eid, shared.eid) AS eid,
    CASE WHEN own.eid IS NOT NULL THEN 'unit' WHEN shared.eid IS NOT NULL THEN 'api' ELSE 'none' END AS matched_by,
    matched_by = 'none' AS is_eid_unresolved
FROM live_wells u
LEFT JOIN golden_wells own ON own.unit_id = u.record_id
LEFT JOIN golden_wells shared ON shared.api_10 = u.api_10
WHERE u.kind = 'production'
QUALIFY row_number() OVER (PARTITION BY u.record_id ORDER BY shared.is_operated IS TRUE DESC, shared.eid) = 1
