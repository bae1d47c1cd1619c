-- uses: live_planning
WITH
    phases AS (
        SELECT well_id, project_id, run_id, unnest(json_extract(body, '$[*]')) AS entry
        FROM live_planning WHERE kind = 'series' AND well_id IS NOT NULL AND run_name = 'Mid Year Reserves'),
    curves AS (
        SELECT * EXCLUDE (entry), trim(entry ->> 'phase', ' ') AS phase,
            unnest(json_extract(entry, '$.series[*]')) AS curve
        FROM phases),
    volumes AS (
        SELECT * EXCLUDE (curve), try_cast(curve ->> 'startDate' AS DATE) AS start_date,
            start_date + generate_subscripts(json_extract(curve, '$.volumes[*]'), 1)::INT - 1 AS volume_date,
            try_cast(unnest(json_extract_string(curve, '$.volumes[*]')) AS DOUBLE) AS volume
        FROM curves)
SELECT well_id, project_id, run_id, volume_date, coalesce(max(volume) FILTER (phase = 'oil'), 0) AS oil_bbl,
    coalesce(max(volume) FILTER (phase = 'gas'), 0) AS gas_mcf,
    coalesce(max(volume) FILTER (phase = 'water'), 0) AS water_bbl, oil_bbl + gas_mcf / 6 AS boe,
    CASE WHEN oil_bbl > 0 THEN gas_mcf / oil_bbl END AS gas_oil_ratio,
    CASE WHEN oil_bbl + water_bbl > 0 THEN 100 * water_bbl / (oil_bbl + water_bbl) END AS water_cut_pct,
    (volume_date - max(start_date))::INT AS days_from_start
FROM volumes
WHERE volume IS NOT NULL AND start_date IS NOT NULL
GROUP BY well_id, project_id, run_id, volume_date
