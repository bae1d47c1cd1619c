-- uses: unit_days
WITH every_day AS (
    SELECT unit_id,
        unnest(generate_series(min(production_date), max(production_date) + 30, INTERVAL 1 DAY))::DATE AS production_date
    FROM unit_days GROUP BY unit_id)
SELECT unit_id, production_date, coalesce(d.record_count, 0) AS record_count, d.record_count IS NULL AS is_filled,
    coalesce(d.boe, 0) AS boe
FROM every_day LEFT JOIN unit_days d USING (unit_id, production_date)
