-- uses: run_months
SELECT project_id, run_id, month AS econ_month, max(m.run_name) AS run_name, count(DISTINCT well_id) AS wells,
    sum(m.gross_boe) AS gross_boe,
    sum(coalesce(list_sum([oil_revenue, gas_revenue, ngl_revenue, condensate_revenue]), 0)) AS total_revenue,
    sum(m.capex) AS capex
FROM run_months m
WHERE one_liner_id IS NOT NULL AND month < DATE '2025-07-01'
GROUP BY project_id, run_id, month
