-- uses: live_wells
SELECT coalesce(u.record_id, a.record_id) AS header_id, a.record_id AS accounting_id,
    coalesce(u.well_code, a.well_code) AS well_code, coalesce(u.well_name, a.well_name) AS property_name,
    coalesce(d.well_name, a.well_name) AS well_name, coalesce(u.is_operated, a.is_operated) AS is_operated,
    d.spud_date,
    left(coalesce(u.well_code, a.well_code), 3) || '-' || coalesce(u.well_code, a.well_code) AS asset_well_key,
    greatest(u.synced_at, a.synced_at, d.synced_at) AS changed_at
FROM (FROM live_wells WHERE kind = 'production') u
FULL JOIN (FROM live_wells WHERE kind = 'accounting') a ON a.well_code = u.well_code
LEFT JOIN live_wells d ON d.kind = 'drilling' AND d.record_id = u.drilling_id
WHERE u.record_type IS DISTINCT FROM 'external out'
QUALIFY row_number() OVER (PARTITION BY header_id ORDER BY a.synced_at DESC, a.record_id DESC) = 1
