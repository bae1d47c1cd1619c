-- uses: live_planning
SELECT doc_id, p10 - p90 AS eur_range, CASE WHEN p50 > 0 THEN 100 * eur_range / p50 END AS range_pct,
    CASE WHEN p90 > 0 THEN p10 / p90 END AS p10_p90_ratio, coalesce(p50, best) AS risked_eur,
    if(d > 0 AND n IS NOT NULL, 100 * (1 - pow(1 - d, n)), 100 * d) AS annual_decline_pct,
    CASE WHEN p10 = p50 AND p50 = p90 THEN 'SUSPICIOUS_IDENTICAL_SCENARIOS'
        WHEN p10 < p90 THEN 'INVERTED_PROBABILISTIC_ORDER' WHEN best IS NULL THEN 'MISSING_BEST_CASE' ELSE 'OK'
        END AS quality_flag
FROM (
    SELECT doc_id, try_cast(body ->> '$.P10.EUR' AS DOUBLE) AS p10, try_cast(body ->> '$.P50.EUR' AS DOUBLE) AS p50,
        try_cast(body ->> '$.P90.EUR' AS DOUBLE) AS p90, try_cast(body ->> 'EUR' AS DOUBLE) AS best,
        try_cast(body ->> '$.SEGMENTS[0].DINOMINAL' AS DOUBLE) AS d,
        MAP {'monthly': 12, 'daily': 365}[lower(frequency)] AS n
    FROM live_planning
    WHERE kind = 'forecast' AND is_forecasted AND forecast_type = 'rate'
        AND 'OBJECT' IN (json_type(body, '$.P10'), json_type(body, '$.P50'), json_type(body, '$.P90')))
