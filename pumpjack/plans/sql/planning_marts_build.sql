-- uses: economics_monthly, economics_variance, reserves_wells, forecast_summary, forecast_segments
-- uses: forecast_by_phase
SELECT table_name, row_count, 0::BIGINT AS duplicate_keys
FROM (
    SELECT 'economics_monthly', count(*) FROM economics_monthly
    UNION ALL SELECT 'economics_variance', count(*) FROM economics_variance
    UNION ALL SELECT 'reserves_wells', count(*) FROM reserves_wells
    UNION ALL SELECT 'forecast_summary', count(*) FROM forecast_summary
    UNION ALL SELECT 'forecast_segments', count(*) FROM forecast_segments
    UNION ALL SELECT 'forecast_by_phase', count(*) FROM forecast_by_phase
) counts (table_name, row_count)
