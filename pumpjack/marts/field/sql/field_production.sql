-- uses: live_field, field_assets
SELECT record_id, kind, grain, record_date, code, completion_name, route_name,
    coalesce(oil_bbl, 0) + coalesce(ngl_bbl, 0) + coalesce(gas_mcf, 0) / 6 AS boe,
    CASE WHEN coalesce(time_on, 0) + coalesce(time_idle, 0) > 0
        THEN round(100 * coalesce(time_on, 0) / (coalesce(time_on, 0) + coalesce(time_idle, 0)), 2) END AS uptime_pct,
    CASE WHEN grain = 'month' AND time_on > 0 THEN oil_bbl / time_on END AS oil_per_day_on,
    CASE WHEN grain = 'month' AND time_on > 0 THEN gas_mcf / time_on END AS gas_per_day_on
FROM live_field LEFT JOIN field_assets USING (object_type, object_id)
WHERE kind IN ('production', 'disposition')
