-- uses: live_subledger, live_masters, chart_of_accounts, golden_wells
SELECT line_id, eid, o.name AS owner_name, c.code AS company_code, f.code AS afe_code, a.main_account, a.category,
    MAP {0: 'Company', 1: 'Purchaser', 3: 'Owner', 4: 'Vendor', 12: 'None', 13: 'Operator'}[b.type_code] AS entity_type,
    entry_date, amount, decimal_interest
FROM live_subledger b
LEFT JOIN chart_of_accounts a USING (account_id)
LEFT JOIN golden_wells ON accounting_id = well_id
LEFT JOIN live_masters o ON o.kind = 'owner' AND o.master_id = party_id
LEFT JOIN live_masters c ON c.kind = 'company' AND c.master_id = company_id
LEFT JOIN live_masters f ON f.kind = 'afe' AND f.master_id = afe_id
WHERE b.kind = 'billing'
