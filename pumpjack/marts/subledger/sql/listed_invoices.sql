-- uses: live_subledger, live_masters
SELECT i.*, c.code AS company_code, o.name AS owner_name
FROM live_subledger i
JOIN live_masters c ON c.kind = 'company' AND c.master_id = company_id
JOIN live_masters o ON o.kind = 'owner' AND o.master_id = party_id
WHERE i.kind = 'ar_invoice'
