-- uses: statement_yields
SELECT * EXCLUDE (contract_id, meter_number, production_date, inlet_mcf) FROM statement_yields
