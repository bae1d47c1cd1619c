-- uses: live_planning
WITH
    counted AS (
        SELECT doc_id, body, coalesce(json_array_length(body, '$.SEGMENTS'), 0)::INT AS segments
        FROM live_planning WHERE kind = 'forecast'),
    numbered AS (SELECT *, unnest(range(greatest(segments, 1)))::INT AS segment_index FROM counted)
SELECT doc_id, segment_index, segments > 0 AS has_segment,
    nullif(trim(segment ->> 'SEGMENTTYPE', ' '), '') AS segment_type, try_cast(body ->> 'EUR' AS DOUBLE) AS total_eur,
    try_cast(segment ->> 'QSTART' AS DOUBLE) AS q_start, try_cast(segment ->> 'QEND' AS DOUBLE) AS q_end,
    try_cast(segment ->> 'STARTDATE' AS DATE) AS start_date, try_cast(segment ->> 'ENDDATE' AS DATE) AS end_date,
    (end_date - start_date)::INT AS duration_days, q_start - q_end AS rate_decline,
    CASE WHEN q_start > 0 THEN 100 * rate_decline / q_start END AS decline_pct,
    CASE WHEN d > 0 THEN 100 * (1 - pow(1 - d, 12)) END AS annual_decline_pct
FROM (
    SELECT *, json_extract(body, '$.SEGMENTS[' || segment_index || ']') AS segment,
        try_cast(segment ->> 'DINOMINAL' AS DOUBLE) AS d
    FROM numbered)
