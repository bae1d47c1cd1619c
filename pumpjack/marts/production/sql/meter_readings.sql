-- uses: live_entries, unit_headers
SELECT idrec, kind AS meter_type, header_name AS meter_name, unit_id, eid, dttm::DATE AS reading_date,
    oil / 0.158987294928 AS oil_bbl, water / 0.158987294928 AS water_bbl, gas / 28.316846592 AS gas_mcf,
    pressure / 6.894757 AS pressure_psi, temperature * 1.8 + 32 AS temperature_f
FROM live_entries JOIN unit_headers ON header_kind = 'meter' AND header_id = idrecparent
WHERE kind IN ('liquid', 'gas', 'gas_pd')
