SELECT * EXCLUDE (name, entry_type, code_1, code_2, code_3, remark),
    nullif(trim(COLUMNS(['name', 'entry_type', 'code_1', 'code_2', 'code_3', 'remark']), ' '), '')
FROM unit_entries
QUALIFY row_number() OVER (PARTITION BY idrec ORDER BY synced_at DESC) = 1 AND is_deleted IS NOT TRUE
