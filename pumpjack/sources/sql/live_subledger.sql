SELECT * REPLACE (nullif(trim(product, ' '), '') AS product)
FROM subledger_lines
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY synced_at DESC) = 1 AND op <> 'd'
