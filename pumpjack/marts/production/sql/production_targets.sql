-- uses: live_entries, unit_headers
SELECT d.idrec, t.entry_type AS target_type, unit_id, eid, d.dttm::DATE AS target_date,
    d.oil / 0.1589873 AS oil_bbl_per_day, d.gas / 28.316846592 AS gas_mcf_per_day,
    coalesce(oil_bbl_per_day, 0) + coalesce(gas_mcf_per_day, 0) / 6 AS boe_per_day,
    CASE WHEN target_type = 'Budget' THEN boe_per_day / 24 END AS budget_boe_per_hour
FROM live_entries d
LEFT JOIN live_entries t ON t.kind = 'target' AND t.idrec = d.idrecparent
LEFT JOIN unit_headers ON header_kind = 'completion' AND header_id = t.idrecparent
WHERE d.kind = 'target_day'
