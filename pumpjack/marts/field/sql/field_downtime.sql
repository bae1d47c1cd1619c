-- uses: live_field, field_assets
WITH
    typed AS (
        SELECT record_id, unnest(['start', 'end']) AS side, unnest([start_date, end_date]) AS day_text,
            unnest([start_time, end_time]) AS time_text
        FROM live_field WHERE kind = 'downtime'),
    parsed AS (
        SELECT record_id, side,
            CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d') THEN try_cast(day_text AS DATE)
                WHEN regexp_full_match(day_text, '\d{1,5}')
                THEN DATE '1899-12-31' + try_cast(day_text AS INT) - if(try_cast(day_text AS INT) >= 60, 1, 0)
                END AS typed_day,
            CASE WHEN time_text IS NULL THEN TIME '00:00:00'
                WHEN regexp_full_match(time_text, '\d\d:\d\d:\d\d') AND time_text < '24'
                THEN try_cast(time_text AS TIME) END AS typed_time
        FROM typed),
    moments AS (
        SELECT record_id, side, if(typed_day = DATE '2999-01-01', DATE '9999-12-31', typed_day) + typed_time AS moment
        FROM parsed WHERE typed_day NOT IN (DATE '1899-12-31', DATE '1900-01-01'))
SELECT f.record_id, code, completion_name, s.moment AS started_at, e.moment AS ended_at,
    coalesce((epoch(date_trunc('hour', e.moment)) - epoch(date_trunc('hour', s.moment))) / 3600, time_idle) AS hours,
    coalesce(oil_bbl, 0) AS lost_boe
FROM live_field f
LEFT JOIN field_assets USING (object_type, object_id)
LEFT JOIN moments s ON s.record_id = f.record_id AND s.side = 'start'
LEFT JOIN moments e ON e.record_id = f.record_id AND e.side = 'end'
WHERE kind = 'downtime'
