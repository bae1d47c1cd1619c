-- uses: live_subledger, live_masters
SELECT i.line_id AS invoice_id, v.name AS vendor_name, coalesce(sum(l.amount), 0) AS paid,
    coalesce(sum(l.discount), 0) AS discount, coalesce(sum(l.withholding), 0) AS withholding,
    i.amount - paid - coalesce(sum(l.discount), 0) AS remaining, count(DISTINCT l.check_id) AS check_count,
    (min(c.entry_date) FILTER (l.voided_date IS NULL) - i.entry_date)::INT AS days_to_first_payment,
    count(l.voided_date) > 0 AS has_voided, (remaining <= 0) IS TRUE AS is_fully_paid,
    (remaining > 0 AND i.due_date < DATE '2025-07-01') IS TRUE AS is_overdue
FROM live_subledger i
LEFT JOIN live_masters v ON v.kind = 'vendor' AND v.master_id = i.party_id
LEFT JOIN live_subledger l ON l.kind = 'ap_check_line' AND l.invoice_id = i.line_id
LEFT JOIN live_subledger c ON c.kind = 'ap_check' AND c.line_id = l.check_id
WHERE i.kind = 'ap_invoice'
GROUP BY i.line_id, v.name, i.amount, i.entry_date, i.due_date
