-- uses: live_entries, golden_wells
SELECT idrec, idrecparent AS unit_id, eid, eid IS NULL AS is_eid_unresolved, dttm::DATE AS disposition_date,
    entry_type AS outlet, oil / 0.158987294928 AS oil_bbl, gas / 28.316846592 AS gas_mcf,
    water / 0.158987294928 AS water_bbl
FROM live_entries LEFT JOIN golden_wells g ON g.unit_id = idrecparent
WHERE kind = 'disposition'
