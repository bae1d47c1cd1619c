-- uses: production_daily, operating_statement_monthly
WITH months AS (
    SELECT coalesce('eid:' || eid, 'unit:' || unit_id) AS well_key,
        date_trunc('month', production_date)::DATE AS production_month, eid,
        coalesce(sum(oil_bbl), 0) AS oil_bbl, coalesce(sum(gas_mcf), 0) AS gas_mcf,
        coalesce(sum(water_bbl), 0) AS water_bbl, coalesce(sum(ngl_bbl), 0) AS ngl_bbl
    FROM production_daily GROUP BY ALL)
SELECT m.*, oil_bbl + gas_mcf / 6 AS gross_boe, revenue, operating_expense, taxes, net_income,
    s.eid IS NOT NULL AS has_statement
FROM months m LEFT JOIN operating_statement_monthly s ON s.eid = m.eid AND s.journal_month = m.production_month
