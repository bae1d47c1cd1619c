-- uses: statement_yields
SELECT business_unit, date_trunc('month', production_date)::DATE AS production_month, basis,
    count(DISTINCT contract_id) AS contracts, count(DISTINCT meter_number) AS meters,
    sum(y.inlet_mcf) AS inlet_mcf, sum(y.ngl_bbl) AS ngl_bbl,
    sum(shrink_factor * y.inlet_mcf) / sum(y.inlet_mcf) AS weighted_shrink,
    sum(total_yield * y.inlet_mcf) / sum(y.inlet_mcf) AS weighted_yield,
    avg(shrink_factor) AS mean_shrink, avg(total_yield) AS mean_yield
FROM statement_yields y
WHERE business_unit IS NOT NULL
GROUP BY ALL
