-- uses: live_outside
WITH bases AS (
    SELECT *, unnest(['allocated', 'settled']) AS basis, unnest([allocated_residue_mcf, settled_residue_mcf]) AS residue,
        unnest([allocated_gallons, settled_gallons]) AS g
    FROM (SELECT record_id, gas_statement.* FROM live_outside WHERE kind = 'gas_statement') WHERE inlet_mcf > 0)
SELECT b.record_id, basis, nullif(trim(c.gas_contract.business_unit, ' '), '') AS business_unit,
    residue / inlet_mcf AS shrink_factor, 1 - shrink_factor AS shrink_loss, g.c2 / 42 / inlet_mcf AS c2_yield,
    g.c3 / 42 / inlet_mcf AS c3_yield, g.ic4 / 42 / inlet_mcf AS ic4_yield, g.nc4 / 42 / inlet_mcf AS nc4_yield,
    g.c5_plus / 42 / inlet_mcf AS c5_plus_yield, g.condensate / 42 / inlet_mcf AS condensate_yield,
    coalesce(list_sum([g.c2, g.c3, g.ic4, g.nc4, g.c5_plus, g.condensate]), 0) / 42 AS ngl_bbl,
    ngl_bbl / inlet_mcf AS total_yield, 1000 * total_yield AS total_yield_per_mmcf,
    coalesce(net_value, 0) - coalesce(fees, 0) - coalesce(taxes, 0) AS net_proceeds,
    contract_id, nullif(trim(meter_number, ' '), '') AS meter_number, production_date, inlet_mcf
FROM bases b LEFT JOIN live_outside c ON c.kind = 'gas_contract' AND c.record_id = contract_id
