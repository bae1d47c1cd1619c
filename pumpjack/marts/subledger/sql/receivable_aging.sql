-- uses: receivable_balances, listed_invoices
SELECT b.invoice_id, company_code, owner_name,
    CASE WHEN type_code >= 0
        THEN ['ADVANCE', 'CLOSEOUT', 'GAS', 'INTEREST', 'JIB', 'MISC', 'REVENUE', 'REVSTMT'][type_code + 1]
        END AS invoice_type,
    CASE WHEN status_code >= 0 THEN ['OPEN', 'CLOSED', 'NEVER'][status_code + 1] END AS statement_status,
    (DATE '2025-07-01' - entry_date)::INT AS age_days, remaining,
    if(age_days <= 0, remaining, 0) AS due_current, if(age_days BETWEEN 1 AND 30, remaining, 0) AS due_1_30,
    if(age_days BETWEEN 31 AND 60, remaining, 0) AS due_31_60,
    if(age_days BETWEEN 61 AND 90, remaining, 0) AS due_61_90, if(age_days > 90, remaining, 0) AS due_over_90, is_open
FROM receivable_balances b JOIN listed_invoices i ON i.line_id = b.invoice_id
