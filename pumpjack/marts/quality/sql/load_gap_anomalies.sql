WITH
    gaps AS (
        SELECT synced_at::DATE AS load_date,
            (epoch_us(synced_at) - lag(epoch_us(synced_at)) OVER (PARTITION BY load_date ORDER BY synced_at)) / 1e6 AS gap
        FROM (SELECT DISTINCT synced_at FROM ledger_lines)),
    daily AS (SELECT load_date, max(gap) AS value FROM gaps GROUP BY load_date HAVING count(*) > 1)
SELECT load_date, value,
    CASE WHEN count(DISTINCT value) OVER earlier > 1
        THEN round((value - avg(value) OVER earlier) / stddev_samp(value) OVER earlier, 4) END AS z_score,
    (abs(z_score) > 3) IS TRUE AS is_anomaly
FROM daily
WINDOW earlier AS (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
