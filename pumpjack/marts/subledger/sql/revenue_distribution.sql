-- uses: live_subledger, live_masters, golden_wells
SELECT line_id, eid, o.code AS owner_code, o.name AS owner_name, p.name AS purchaser_name, c.code AS company_code,
    product, r.type_code AS interest_type, status_code, date_trunc('month', entry_date)::DATE AS production_month,
    amount, decimal_interest
FROM live_subledger r
LEFT JOIN golden_wells ON accounting_id = well_id
LEFT JOIN live_masters o ON o.kind = 'owner' AND o.master_id = party_id
LEFT JOIN live_masters p ON p.kind = 'purchaser' AND p.master_id = purchaser_id
LEFT JOIN live_masters c ON c.kind = 'company' AND c.master_id = company_id
WHERE r.kind = 'revenue'
