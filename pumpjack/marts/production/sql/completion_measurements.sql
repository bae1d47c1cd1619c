-- uses: live_entries, unit_headers
SELECT idrec, kind, entry_type, unit_id, eid, dttm::DATE AS entry_date, pressure / 6.894757 AS pressure_psi,
    temperature * 1.8 + 32 AS temperature_f,
    CASE WHEN kind = 'test' THEN coalesce(oil, 0) / 0.1589873 + coalesce(gas, 0) / 28.316846592 / 6 END AS boe_per_day
FROM live_entries LEFT JOIN unit_headers ON header_kind = 'completion' AND header_id = idrecparent
WHERE kind IN ('test', 'parameter', 'status')
