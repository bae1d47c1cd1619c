-- uses: live_entries
SELECT m.idrec, m.idrecparent AS facility_id, f.name AS facility_name,
    date_trunc('month', m.dttm)::DATE AS facility_month, m.oil / 0.158987294928 AS oil_bbl,
    m.gas / 28.316846592 AS gas_mcf, m.water / 0.158987294928 AS water_bbl,
    coalesce(oil_bbl, 0) + coalesce(gas_mcf, 0) / 6 AS gross_boe,
    (m.closing - m.opening) / 0.158987294928 AS stock_change_bbl
FROM live_entries m LEFT JOIN live_entries f ON f.kind = 'facility' AND f.idrec = m.idrecparent
WHERE m.kind = 'facility_month'
