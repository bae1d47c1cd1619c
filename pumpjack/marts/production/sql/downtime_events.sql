-- uses: downtime_runs, unit_headers
SELECT min(idrec) AS event_id, completion_id, eid, code_1, code_2, code_3, min(first_day) AS event_start,
    max(last_day) AS event_end, sum(hours) AS event_hours, count(*) AS record_count,
    (coalesce(event_end, DATE '2025-06-30') - event_start)::INT AS days_down
FROM downtime_runs LEFT JOIN unit_headers ON header_kind = 'completion' AND header_id = completion_id
GROUP BY run, completion_id, eid, code_1, code_2, code_3
