-- uses: run_months
SELECT doc_id, well_id, run_id, month AS econ_month, if(gross_boe > 0, 1, 0) AS gross_wells,
    if(gross_boe > 0, if(wi_oil >= wi_gas, wi_oil, if(wi_oil < wi_gas, wi_gas, NULL)) / 100, 0) AS net_wells,
    net_gas_mcf * try_cast(body ->> 'shrunk_gas_btu' AS DOUBLE) / 1000 AS net_gas_mmbtu,
    oil_revenue + oil_processing + condensate_revenue - oil_expense - condensate_expense - condensate_severance
        AS net_oil_revenue,
    ngl_revenue - ngl_expense AS net_ngl_revenue,
    net_oil_revenue + gas_revenue + net_ngl_revenue - common - coalesce(list_sum(fixed_items), 0) AS operating_income,
    oil_revenue + gas_revenue + ngl_revenue - common - fixed_total - condensate_severance - capex AS cash_flow
FROM (SELECT *, gas_expense + oil_processing + water_disposal + ad_valorem_tax + severance_tax AS common FROM run_months)
WHERE one_liner_id IS NOT NULL
