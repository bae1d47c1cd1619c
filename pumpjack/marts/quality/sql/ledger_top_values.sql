-- uses: live_ledger
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST))::INT AS value_rank,
    value, count(*) AS line_count, 100 * count(*) / (SELECT count(*) FROM live_ledger) AS share_pct
FROM (
    SELECT unnest(['source_module', 'currency_id', 'well_id', 'description']) AS column_name,
        unnest([source_module, currency_id, well_id, description]) AS value
    FROM live_ledger)
GROUP BY column_name, value
QUALIFY value_rank <= 5
