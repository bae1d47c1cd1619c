-- uses: daily_forecast, live_wells, production_daily
SELECT well_id, project_id, run_id, date_trunc('month', volume_date)::DATE AS production_month, w.eid,
    count(*) AS compared_days, sum(boe) AS forecast_boe, sum(actual) AS actual_boe,
    CASE WHEN sum(boe) > 0 THEN sum(actual) / sum(boe) END AS attainment
FROM daily_forecast
JOIN live_wells w ON kind = 'planning' AND record_id = well_id
JOIN (SELECT eid, production_date, sum(gross_boe) AS actual FROM production_daily GROUP BY ALL) p
    ON p.eid = w.eid AND production_date = volume_date
GROUP BY ALL
