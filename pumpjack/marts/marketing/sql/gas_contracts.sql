-- uses: live_outside
SELECT record_id AS contract_id, nullif(trim(business_unit, ' '), '') AS business_unit, start_date, end_date,
    (end_date - start_date)::INT AS term_days,
    (start_date > DATE '2025-07-01' OR end_date < DATE '2025-07-01') IS NOT TRUE AS is_in_force,
    count(s.contract_id) AS statements, max(production_date) AS last_production_date, sum(s.inlet_mcf) AS inlet_mcf,
    sum(coalesce(net_value, 0) - coalesce(fees, 0) - coalesce(taxes, 0)) FILTER (s.contract_id IS NOT NULL)
        AS net_proceeds
FROM (SELECT record_id, gas_contract.* FROM live_outside WHERE kind = 'gas_contract')
LEFT JOIN (SELECT gas_statement.* FROM live_outside WHERE kind = 'gas_statement') s ON s.contract_id = record_id
GROUP BY ALL
