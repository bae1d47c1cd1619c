WITH newest (table_name, newest_at) AS (
    SELECT 'ledger_lines', max(synced_at) FROM ledger_lines
    UNION ALL SELECT 'subledger_lines', max(synced_at) FROM subledger_lines
    UNION ALL SELECT 'deck_records', max(synced_at) FROM deck_records
    UNION ALL SELECT 'well_records', max(synced_at) FROM well_records
    UNION ALL SELECT 'allocations', max(synced_at) FROM allocations
    UNION ALL SELECT 'unit_entries', max(synced_at) FROM unit_entries
    UNION ALL SELECT 'field_records', max(synced_at) FROM field_records
    UNION ALL SELECT 'drilling_records', max(synced_at) FROM drilling_records
    UNION ALL SELECT 'planning_docs', max(synced_at) FROM planning_docs
    UNION ALL SELECT 'outside_records', max(synced_at) FROM outside_records)
SELECT *, (epoch_us(TIMESTAMP '2025-07-01') - epoch_us(newest_at)) / 3600e6 AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM newest
