-- uses: live_entries, unit_well_resolution
SELECT h.idrec AS header_id, h.kind AS header_kind, h.name AS header_name, h.idrecparent AS unit_id, r.eid
FROM live_entries h LEFT JOIN unit_well_resolution r ON r.unit_id = h.idrecparent
