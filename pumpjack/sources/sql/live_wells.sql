SELECT record_id, kind, is_operated, latitude, longitude, lateral_ft, vertical_ft, measured_ft, stages,
    first_year_oil_bbl, cumulative_boe, spud_date, completion_date, first_production_date, drilling_id,
    user_fields, synced_at,
    nullif(trim(COLUMNS([
        'well_code', 'eid', 'api_10', 'api_14', 'well_name', 'record_type', 'sub_type', 'state', 'county', 'status',
        'configuration', 'lift_method', 'operator_name', 'asset_company']), ' '), '')
FROM well_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY synced_at DESC) = 1 AND is_deleted IS NOT TRUE
