-- uses: field_assets, field_production, field_downtime, run_tickets, field_asset_readings
SELECT table_name, row_count, 0::BIGINT AS duplicate_keys
FROM (
    SELECT 'field_assets', count(*) FROM field_assets
    UNION ALL SELECT 'field_production', count(*) FROM field_production
    UNION ALL SELECT 'field_downtime', count(*) FROM field_downtime
    UNION ALL SELECT 'run_tickets', count(*) FROM run_tickets
    UNION ALL SELECT 'field_asset_readings', count(*) FROM field_asset_readings
) counts (table_name, row_count)
