SELECT * EXCLUDE (deck_type, product, code), nullif(trim(COLUMNS(['deck_type', 'product', 'code']), ' '), '')
FROM deck_records
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY synced_at DESC) = 1 AND op <> 'd'
