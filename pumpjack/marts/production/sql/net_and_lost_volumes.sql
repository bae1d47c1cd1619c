-- uses: live_allocations, live_entries
SELECT a.idrec, idrecunit AS unit_id,
    volnewprodallochcliq / 0.158987294928 * nrihcliq AS net_oil_bbl,
    voldispsalegas / 28.316846592 * nrigas AS net_gas_sales_mcf,
    coalesce(net_oil_bbl, 0) + coalesce(net_gas_sales_mcf, 0) / 6 AS net_boe,
    (coalesce(volnewprodallochcliq, 0) - coalesce(voldifftargethcliq, 0)) / 0.158987294928 * coalesce(durdown, 0)
        AS lost_oil_bbl,
    (coalesce(volnewprodallocgas, 0) - coalesce(voldifftargetgas, 0)) / 28.316846592 * coalesce(durdown, 0)
        AS lost_gas_mcf,
    0 - (lost_oil_bbl + lost_gas_mcf / 6) AS downtime_boe,
    d.code_1 AS downtime_code
FROM live_allocations a LEFT JOIN live_entries d ON d.kind = 'downtime' AND d.idrec = a.idrecdowntime
