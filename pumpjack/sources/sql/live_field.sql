SELECT * EXCLUDE (name, grain, start_date, start_time, end_date, end_time),
    nullif(trim(COLUMNS(['name', 'grain', 'start_date', 'start_time', 'end_date', 'end_time']), ' '), '')
FROM field_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY synced_at DESC) = 1 AND is_deleted IS NOT TRUE
