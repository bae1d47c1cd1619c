-- uses: allocations_staged, live_wells, unit_well_resolution
SELECT unit_id, allocated_at::DATE AS production_date, idrec, r.eid, is_eid_unresolved,
    oil_bbl, gas_mcf, water_bbl, ngl_bbl, downtime_hours, coalesce(oil_bbl, 0) + coalesce(gas_mcf, 0) / 6 AS gross_boe
FROM allocations_staged a
JOIN unit_well_resolution r USING (unit_id)
JOIN live_wells u ON u.record_id = unit_id AND u.record_type = 'pvunitcomp'
WHERE allocated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unit_id, production_date ORDER BY a.synced_at DESC, idrec) = 1
