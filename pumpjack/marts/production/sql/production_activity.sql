-- uses: unit_days
WITH days AS (FROM unit_days WHERE production_date > DATE '2022-12-31' AND production_date < DATE '2025-06-30')
SELECT d.unit_id, d.production_date, d.boe,
    sum(e.boe * (d.production_date - e.production_date <= 7)::INT) AS boe_7d,
    sum(e.boe * (d.production_date - e.production_date <= 30)::INT) AS boe_30d,
    (boe_7d < 1) IS NOT TRUE AS has_production_7d, (boe_30d < 1) IS NOT TRUE AS has_production_30d
FROM days d LEFT JOIN days e ON e.unit_id = d.unit_id AND e.production_date < d.production_date
GROUP BY d.unit_id, d.production_date, d.boe
