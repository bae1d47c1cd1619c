-- uses: live_subledger, listed_invoices, receivable_balances, live_wells
SELECT m.line_id, b.invoice_id,
    CASE m.kind WHEN 'ar_invoice' THEN coalesce(MAP {0: 'Adv', 1: 'Cls', 5: 'Misc'}[m.type_code], 'JIB')
        WHEN 'ar_payment' THEN 'Pymt' WHEN 'ar_netting' THEN 'Net'
        ELSE coalesce(MAP {0: 'AAdv', 1: 'Xclear'}[m.type_code], 'Adj.') END AS movement_type,
    owner_name, well_code, m.entry_date, coalesce(if(m.kind = 'ar_netting', -m.amount, m.amount), 0) AS amount,
    remaining, is_open
FROM live_subledger m
JOIN listed_invoices i ON i.line_id = if(m.kind = 'ar_invoice', m.line_id, m.invoice_id)
JOIN receivable_balances b ON b.invoice_id = i.line_id
LEFT JOIN live_wells w ON w.kind = 'accounting' AND w.record_id = i.well_id
WHERE m.kind IN ('ar_invoice', 'ar_payment', 'ar_adjustment', 'ar_netting')
