-- uses: live_subledger, live_masters
SELECT line_id, k.kind, c.code AS company_code, p.code AS payee_code, p.name AS payee_name, a.main_account,
    entry_date AS check_date, amount, if(is_system, 'System', 'Manual') AS check_type,
    if(is_reconciled, 'YES', '') AS reconciled, if(voided_date IS NULL, 'NO', 'YES') AS voided
FROM live_subledger k
JOIN live_masters c ON c.kind = 'company' AND c.master_id = company_id
LEFT JOIN live_masters p ON p.kind = if(k.kind = 'ap_check', 'vendor', 'owner') AND p.master_id = party_id
LEFT JOIN live_masters a ON a.kind = 'account' AND a.master_id = account_id
WHERE k.kind = 'ap_check' OR (k.kind = 'owner_check' AND p.master_id IS NOT NULL)
