-- uses: downtime_runs
SELECT idrec, completion_id, first_day, hours, min(idrec) OVER event AS event_id,
    min(first_day) OVER event AS event_start, max(last_day) OVER event AS event_end,
    sum(hours) OVER event AS event_hours
FROM downtime_runs
WINDOW event AS (PARTITION BY run)
