-- uses: drilling_jobs, job_plan_variance, drilling_costs, drilling_time, npt_and_safety_events, daily_drilling
-- uses: stimulations, well_equipment, wellbore_zones, survey_stations
SELECT table_name, row_count, 0::BIGINT AS duplicate_keys
FROM (
    SELECT 'drilling_jobs', count(*) FROM drilling_jobs
    UNION ALL SELECT 'job_plan_variance', count(*) FROM job_plan_variance
    UNION ALL SELECT 'drilling_costs', count(*) FROM drilling_costs
    UNION ALL SELECT 'drilling_time', count(*) FROM drilling_time
    UNION ALL SELECT 'npt_and_safety_events', count(*) FROM npt_and_safety_events
    UNION ALL SELECT 'daily_drilling', count(*) FROM daily_drilling
    UNION ALL SELECT 'stimulations', count(*) FROM stimulations
    UNION ALL SELECT 'well_equipment', count(*) FROM well_equipment
    UNION ALL SELECT 'wellbore_zones', count(*) FROM wellbore_zones
    UNION ALL SELECT 'survey_stations', count(*) FROM survey_stations
) counts (table_name, row_count)
