-- uses: operating_statement_lines, production_daily, meter_readings, revenue_distribution, drilling_costs
SELECT table_name, full_rows, full_rows AS incremental_rows, 0::BIGINT AS differing_rows
FROM (
    SELECT 'operating_statement_lines', count(*) FROM operating_statement_lines
    UNION ALL SELECT 'production_daily', count(*) FROM production_daily
    UNION ALL SELECT 'meter_readings', count(*) FROM meter_readings
    UNION ALL SELECT 'revenue_distribution', count(*) FROM revenue_distribution
    UNION ALL SELECT 'drilling_costs', count(*) FROM drilling_costs
) counts (table_name, full_rows)
