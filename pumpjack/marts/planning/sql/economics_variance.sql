-- uses: live_planning
SELECT doc_id, well_id, run_name, changes[1] AS after_tax_npv_pct, changes[2] AS before_tax_npv_pct,
    changes[3] AS irr_pct, changes[4] AS capex_pct
FROM (
    SELECT *, list_transform(['after_tax_npv_10.0', 'before_tax_npv_10.0', 'irr', 'capex'], lambda field: round(
        (try_cast(body ->> ('/' || field) AS DOUBLE) - try_cast(body ->> ('/reference_' || field) AS DOUBLE))
        / nullif(try_cast(body ->> ('/reference_' || field) AS DOUBLE), 0) * 100, 2)) AS changes
    FROM live_planning WHERE kind = 'one_liner')
