-- uses: live_field, field_assets
SELECT record_id, if(object_type = 2, 'METER', 'TANK') AS equipment_type, asset_name, a.completion_id,
    completion_name, record_date, oil_bbl, water_bbl
FROM live_field LEFT JOIN field_assets a USING (object_type, object_id)
WHERE kind = 'ticket' AND object_type IN (2, 3)
