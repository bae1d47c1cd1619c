-- uses: live_planning
SELECT doc_id, metric,
    CASE WHEN metric IN ('gross_boe', 'net_gas_mcf') THEN 'volume' WHEN metric LIKE 'wi%' THEN 'interest'
        WHEN metric LIKE '%revenue' THEN 'revenue' WHEN regexp_matches(metric, 'tax|severance') THEN 'tax'
        WHEN metric = 'capex' THEN 'capital' ELSE 'expense' END AS category,
    month AS econ_month, value
FROM (
    UNPIVOT (SELECT doc_id, econ.* FROM live_planning WHERE kind = 'econ_month')
    ON COLUMNS(* EXCLUDE (doc_id, month, fixed_items)) INTO NAME metric VALUE value)
