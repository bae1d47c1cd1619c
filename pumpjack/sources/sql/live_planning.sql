SELECT * EXCLUDE (run_name, phase, forecast_type, status, frequency, body),
    nullif(trim(COLUMNS(['run_name', 'phase', 'forecast_type', 'status', 'frequency']), ' '), ''),
    try_cast(body AS JSON) AS body
FROM planning_docs
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY synced_at DESC) = 1 AND is_deleted IS NOT TRUE
