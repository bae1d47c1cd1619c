-- uses: live_planning
SELECT doc_id, try_cast(curve ->> 'EUR' AS DOUBLE) AS eur, try_cast(curve ->> '$.SEGMENTS[0].B' AS DOUBLE) AS b_factor,
    try_cast(curve ->> '$.SEGMENTS[0].DINOMINAL' AS DOUBLE) AS decline,
    try_cast(curve ->> '$.SEGMENTS[0].QSTART' AS DOUBLE) AS initial_rate,
    try_cast(curve ->> '$.SEGMENTS[0].STARTDATE' AS DATE) AS start_date,
    CASE WHEN shape = 'arps' AND b_factor >= 0
            THEN ['Exponential', 'Hyperbolic', 'Harmonic', 'Modified Hyperbolic'][
                1 + (b_factor > 0)::INT + (b_factor >= 1)::INT + (b_factor > 1)::INT]
        ELSE coalesce(MAP {'arps_modified': 'Modified Hyperbolic', 'flat': 'Flat Production'}[shape], shape)
        END AS decline_type,
    if(decline > 0.5, 'HIGH', if(decline > 0.2, 'MEDIUM', if(decline > 0, 'LOW', 'NONE'))) AS decline_class,
    if(age <= 30, 'RECENT', if(age <= 90, 'QUARTER_OLD', if(age <= 365, 'YEAR_OLD', 'HISTORICAL'))) AS age_class,
    is_forecasted IS TRUE AND initial_rate IS NULL AS is_missing_data
FROM (
    SELECT *, if(forecast_type = 'rate', body, NULL) AS curve, DATE '2025-07-01' - run_at::DATE AS age,
        nullif(trim(curve ->> '$.SEGMENTS[0].SEGMENTTYPE', ' '), '') AS shape
    FROM live_planning WHERE kind = 'forecast')
