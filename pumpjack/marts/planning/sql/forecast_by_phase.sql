-- uses: live_planning, live_wells
SELECT well_id, project_id, run_id, left(api_14, 10) AS api_10,
    max(eur) FILTER (fluid = 'oil') AS oil_eur, max(eur) FILTER (fluid = 'gas') AS gas_eur,
    max(eur) FILTER (fluid = 'water') AS water_eur, max(run_at::DATE) FILTER (fluid = 'oil') AS oil_date,
    max(run_at::DATE) FILTER (fluid = 'gas') AS gas_date, max(run_at::DATE) FILTER (fluid = 'water') AS water_date
FROM (SELECT *, lower(phase) AS fluid, try_cast(body ->> 'EUR' AS DOUBLE) AS eur FROM live_planning) f
JOIN live_wells w ON w.kind = 'planning' AND w.record_id = well_id
WHERE f.kind = 'forecast'
GROUP BY well_id, project_id, run_id, api_14
