-- uses: run_months
SELECT doc_id, project_id, run_name, well_id, month AS econ_month,
    coalesce(list_sum([oil_revenue, gas_revenue, ngl_revenue, condensate_revenue]), 0) AS total_revenue,
    total_revenue / nullif(capex, 0) AS revenue_to_capex,
    CASE WHEN gross_boe > 0 THEN capex / gross_boe END AS capex_per_boe, (month < DATE '2025-07-01') IS TRUE AS is_past
FROM run_months
