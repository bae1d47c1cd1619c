-- uses: run_tickets, field_asset_readings, npt_and_safety_events, drilling_time, drilling_jobs, drilling_costs
-- uses: stimulations, crm_owner_directory, statement_map, interest_history, receivable_aging, revenue_distribution
-- uses: downtime_events, tank_inventory, production_targets, facility_monthly, lift_readings, meter_readings
-- uses: distribution_daily
WITH counted (table_name, test_name, severity, checked_rows, failures) AS (
    SELECT 'run_tickets', 'accepted_values', 'error', count(*),
        MAP {'equipment_type': count_if(equipment_type NOT IN ('TANK', 'METER'))} FROM run_tickets
    UNION ALL SELECT 'npt_and_safety_events', 'accepted_values', 'error', count(*),
        MAP {'event_type': count_if(event_type NOT IN ('npt', 'check', 'incident'))} FROM npt_and_safety_events
    UNION ALL SELECT 'crm_owner_directory', 'accepted_values', 'error', count(*),
        MAP {'owner_source': count_if(owner_source NOT IN ('contact', 'company_only'))} FROM crm_owner_directory
    UNION ALL SELECT 'statement_map', 'accepted_values', 'warn', count(*),
        MAP {'value_type': count_if(value_type NOT IN ('NET QTY AMT', 'NET VALUE AMT')),
            'product': count_if(product NOT IN ('OIL', 'GAS', 'NGL', 'BOE', 'OTHER'))} FROM statement_map
    UNION ALL SELECT 'drilling_time', 'not_negative', 'warn', count(*),
        MAP {'hours': count_if(hours < 0)} FROM drilling_time
    UNION ALL SELECT 'npt_and_safety_events', 'not_negative', 'warn', count(*),
        MAP {'hours': count_if(hours < 0)} FROM npt_and_safety_events WHERE event_type = 'npt'
    UNION ALL SELECT 'drilling_time', 'not_null', 'error', count(*),
        MAP {'job_id': count_if(job_id IS NULL)} FROM drilling_time
    UNION ALL SELECT 'interest_history', 'not_null', 'error', count(*),
        MAP {'deck_type': count_if(deck_type IS NULL), 'interest_type': count_if(interest_type IS NULL)}
        FROM interest_history
    UNION ALL SELECT 'receivable_aging', 'not_null', 'error', count(*),
        MAP {'remaining': count_if(remaining IS NULL)} FROM receivable_aging
    UNION ALL SELECT 'field_asset_readings', 'not_null', 'error', count(*),
        MAP {'record_date': count_if(record_date IS NULL)} FROM field_asset_readings
    UNION ALL SELECT 'tank_inventory', 'not_null', 'error', count(*),
        MAP {'tank_date': count_if(tank_date IS NULL)} FROM tank_inventory
    UNION ALL SELECT 'production_targets', 'not_null', 'error', count(*),
        MAP {'target_date': count_if(target_date IS NULL)} FROM production_targets
    UNION ALL SELECT 'facility_monthly', 'not_null', 'error', count(*),
        MAP {'facility_month': count_if(facility_month IS NULL)} FROM facility_monthly
    UNION ALL SELECT 'downtime_events', 'not_null', 'error', count(*),
        MAP {'event_start': count_if(event_start IS NULL)} FROM downtime_events
    UNION ALL SELECT 'lift_readings', 'not_null', 'error', count(*),
        MAP {'completion_id': count_if(completion_id IS NULL)} FROM lift_readings
    UNION ALL SELECT 'drilling_jobs', 'not_null', 'warn', count(*),
        MAP {'category': count_if(category IS NULL)} FROM drilling_jobs
    UNION ALL SELECT 'drilling_costs', 'not_null', 'warn', count(*),
        MAP {'job_id': count_if(job_id IS NULL), 'report_date': count_if(report_date IS NULL),
            'cost': count_if(cost IS NULL)} FROM drilling_costs
    UNION ALL SELECT 'drilling_time', 'not_null', 'warn', count(*),
        MAP {'hours': count_if(hours IS NULL)} FROM drilling_time
    UNION ALL SELECT 'stimulations', 'not_null', 'warn', count(*),
        MAP {'start_date': count_if(start_date IS NULL)} FROM stimulations
    UNION ALL SELECT 'interest_history', 'not_null', 'warn', count(*),
        MAP {'well_id': count_if(well_id IS NULL), 'owner_id': count_if(owner_id IS NULL)} FROM interest_history
    UNION ALL SELECT 'revenue_distribution', 'not_null', 'warn', count(*),
        MAP {'production_month': count_if(production_month IS NULL)} FROM revenue_distribution
    UNION ALL SELECT 'meter_readings', 'not_null', 'warn', count(*),
        MAP {'reading_date': count_if(reading_date IS NULL)} FROM meter_readings
    UNION ALL SELECT 'distribution_daily', 'not_null', 'warn', count(*),
        MAP {'disposition_date': count_if(disposition_date IS NULL)} FROM distribution_daily
    UNION ALL SELECT 'crm_owner_directory', 'not_null', 'warn', count(*),
        MAP {'full_name': count_if(full_name IS NULL)} FROM crm_owner_directory)
SELECT table_name, column_name, test_name, checked_rows, coalesce(failures[column_name], 0)::BIGINT AS failing_rows,
    severity, if(failing_rows = 0, 'pass', severity) AS status
FROM (SELECT *, unnest(map_keys(failures)) AS column_name FROM counted)
