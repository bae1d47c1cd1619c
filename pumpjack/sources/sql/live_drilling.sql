SELECT * EXCLUDE (category, name, status, remark),
    nullif(trim(COLUMNS(['category', 'name', 'status', 'remark']), ' '), '')
FROM drilling_records
QUALIFY row_number() OVER (PARTITION BY idrec ORDER BY synced_at DESC) = 1 AND is_deleted IS NOT TRUE
