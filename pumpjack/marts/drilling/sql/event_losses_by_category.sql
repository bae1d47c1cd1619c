-- uses: npt_and_safety_events
SELECT category AS event_category, year(event_date)::INT AS year,
    count(*) FILTER (event_type = 'npt') AS npt_events, sum(hours) FILTER (is_countable_npt) AS countable_npt_hours,
    sum(cost) FILTER (event_type = 'npt') AS npt_cost, count(*) FILTER (event_type = 'check') AS safety_checks,
    count(*) FILTER (event_type = 'incident') AS incidents,
    sum(hours) FILTER (event_type = 'incident') AS lost_time_hours,
    sum(cost) FILTER (event_type = 'incident') AS incident_cost
FROM npt_and_safety_events
GROUP BY ALL
