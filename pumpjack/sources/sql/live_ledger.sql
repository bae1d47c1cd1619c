SELECT * REPLACE (
    nullif(trim(source_module, ' '), '') AS source_module,
    nullif(trim(description, ' '), '') AS description)
FROM ledger_lines
QUALIFY row_number() OVER (PARTITION BY gl_id ORDER BY synced_at DESC) = 1 AND op <> 'd'
