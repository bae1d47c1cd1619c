-- uses: live_subledger, live_masters, live_wells
SELECT line_id AS invoice_id, c.code AS company_code, o.code AS owner_code, o.name AS owner_name,
    o.is_held IS TRUE AS is_billing_held, well_code, voucher_id, entry_date AS invoice_date, amount AS invoice_amount,
    is_posted IS TRUE AS is_posted,
    CASE WHEN i.type_code >= 0
        THEN ['ADVANCE', 'CLOSEOUT', 'GAS', 'INTEREST', 'JIB', 'MISC', 'REVENUE', 'REVSTMT'][i.type_code + 1]
        END AS invoice_type,
    CASE WHEN status_code >= 0 THEN ['OPEN', 'CLOSED', 'NEVER'][status_code + 1] END AS statement_status
FROM live_subledger i
LEFT JOIN live_masters c ON c.kind = 'company' AND c.master_id = company_id
LEFT JOIN live_masters o ON o.kind = 'owner' AND o.master_id = party_id
LEFT JOIN live_wells w ON w.kind = 'accounting' AND record_id = well_id
WHERE i.kind = 'ar_invoice'
