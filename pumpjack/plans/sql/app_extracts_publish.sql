WITH raw (table_name, kind, id, is_deleted, synced_at) AS (
    SELECT 'well_records', kind, record_id, is_deleted, synced_at FROM well_records
    UNION ALL SELECT 'allocations', 'allocations', idrec, is_deleted, synced_at FROM allocations
    UNION ALL SELECT 'unit_entries', kind, idrec, is_deleted, synced_at FROM unit_entries
    UNION ALL SELECT 'field_records', kind, record_id::TEXT, is_deleted, synced_at FROM field_records
    UNION ALL SELECT 'drilling_records', kind, idrec, is_deleted, synced_at FROM drilling_records)
SELECT table_name, kind, count(*) AS raw_rows, count(*) FILTER (is_live) AS row_count,
    max(synced_at) FILTER (is_live) AS last_synced_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY synced_at DESC) = 1 AND is_deleted IS NOT TRUE
        AS is_live
    FROM raw)
GROUP BY ALL
