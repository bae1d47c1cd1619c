-- uses: live_field, field_assets
SELECT record_id, object_type, grain, record_date, object_key, asset_name, completion_name, gas_mcf, time_on,
    CASE WHEN object_type = 3 THEN oil_bbl - begin_oil_bbl END AS oil_change_bbl,
    CASE WHEN object_type = 3 THEN water_bbl - begin_water_bbl END AS water_change_bbl
FROM live_field LEFT JOIN field_assets USING (object_type, object_id)
WHERE kind = 'reading'
