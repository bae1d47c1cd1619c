-- uses: live_planning, forecast_parameters
WITH taken AS (
    SELECT well_id, run_id, upper(phase) AS fluid, upper(status) AS state, coalesce(eur, 0) AS eur, initial_rate,
        row_number() OVER (PARTITION BY well_id, fluid ORDER BY run_at DESC NULLS LAST, doc_id DESC) = 1 AS is_latest
    FROM live_planning JOIN forecast_parameters USING (doc_id)
    WHERE is_forecasted AND well_id IS NOT NULL AND phase IS NOT NULL)
SELECT well_id, sum(if(is_latest AND fluid = 'OIL', eur, 0)) AS oil_eur,
    sum(if(is_latest AND fluid = 'GAS', eur, 0)) AS gas_eur, sum(if(is_latest AND fluid = 'WATER', eur, 0)) AS water_eur,
    sum(eur) FILTER (is_latest) AS total_eur, max(initial_rate) FILTER (is_latest AND fluid = 'OIL') AS oil_initial_rate,
    coalesce(string_agg(fluid || ':' || state, ', ' ORDER BY fluid || ':' || state) FILTER (is_latest), '')
        AS phase_statuses,
    count(*) FILTER (is_latest AND state <> 'APPROVED') = 0 AS all_approved,
    if(total_eur > 1e6, 'HIGH_EUR', if(total_eur > 5e5, 'MEDIUM_EUR', if(total_eur > 1e5, 'LOW_EUR', 'MARGINAL')))
        AS eur_class,
    count(DISTINCT run_id) AS versions, count(DISTINCT run_id) FILTER (state = 'APPROVED') AS approved_versions
FROM taken
GROUP BY well_id
