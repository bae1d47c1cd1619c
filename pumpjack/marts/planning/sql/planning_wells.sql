-- uses: live_wells
SELECT record_id AS well_id, record_type AS well_scope, eid, well_name, left(api_14, 10) AS api_10, state,
    regexp_replace(county, ' *\([A-Z]{2}\)$', '') AS county,
    if(vertical_ft > 0 AND lateral_ft > 0, vertical_ft + lateral_ft, measured_ft) AS total_depth_ft,
    if(lateral_ft >= 10000, 'Long Lateral', if(lateral_ft >= 5000, 'Medium Lateral',
        if(lateral_ft > 0, 'Short Lateral', 'Vertical'))) AS well_class
FROM live_wells
WHERE kind = 'planning'
