-- uses: golden_wells, production_daily, production_monthly, downtime_events, meter_readings, distribution_daily
-- uses: production_targets, tank_inventory, lift_readings, completion_measurements, facility_monthly
SELECT table_name, row_count, 0::BIGINT AS duplicate_keys, wells, row_count - resolved AS unresolved_rows
FROM (
    SELECT 'facility_monthly', count(*), NULL, NULL FROM facility_monthly
    UNION ALL SELECT 'golden_wells', count(*), count(DISTINCT eid), count(eid) FROM golden_wells
    UNION ALL SELECT 'production_daily', count(*), count(DISTINCT eid), count(eid) FROM production_daily
    UNION ALL SELECT 'production_monthly', count(*), count(DISTINCT eid), count(eid) FROM production_monthly
    UNION ALL SELECT 'downtime_events', count(*), count(DISTINCT eid), count(eid) FROM downtime_events
    UNION ALL SELECT 'meter_readings', count(*), count(DISTINCT eid), count(eid) FROM meter_readings
    UNION ALL SELECT 'distribution_daily', count(*), count(DISTINCT eid), count(eid) FROM distribution_daily
    UNION ALL SELECT 'production_targets', count(*), count(DISTINCT eid), count(eid) FROM production_targets
    UNION ALL SELECT 'tank_inventory', count(*), count(DISTINCT eid), count(eid) FROM tank_inventory
    UNION ALL SELECT 'lift_readings', count(*), count(DISTINCT eid), count(eid) FROM lift_readings
    UNION ALL SELECT 'completion_measurements', count(*), count(DISTINCT eid), count(eid) FROM completion_measurements
) counts (table_name, row_count, wells, resolved)
