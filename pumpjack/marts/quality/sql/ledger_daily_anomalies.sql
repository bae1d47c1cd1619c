-- uses: live_ledger
WITH daily AS (
    SELECT journal_date, count(*)::DOUBLE AS line_count,
        coalesce(sum(net_value) FILTER (is_posted), 0)::DOUBLE AS net_sum,
        (count(*) FILTER (is_posted AND coalesce(net_value, 0) = 0))::DOUBLE AS zero_count
    FROM live_ledger WHERE journal_date IS NOT NULL GROUP BY journal_date)
SELECT journal_date, metric, value,
    CASE WHEN count(DISTINCT value) OVER earlier > 1
        THEN round((value - avg(value) OVER earlier) / stddev_samp(value) OVER earlier, 4) END AS z_score,
    (abs(z_score) > if(metric = 'line_count', 4, 3)) IS TRUE AS is_anomaly
FROM (UNPIVOT daily ON line_count, net_sum, zero_count INTO NAME metric VALUE value)
WINDOW earlier AS (PARTITION BY metric ORDER BY journal_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
