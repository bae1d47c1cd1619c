-- uses: listed_invoices, live_subledger
WITH
    moved AS (
        SELECT invoice_id, sum(amount) FILTER (kind = 'ar_payment') AS paid,
            sum(amount) FILTER (kind = 'ar_adjustment') AS adjusted, sum(amount) FILTER (kind = 'ar_netting') AS netted
        FROM live_subledger GROUP BY invoice_id),
    matched AS (
        FROM live_subledger
        WHERE kind = 'ar_closeout' AND voucher_id IN (SELECT voucher_id FROM listed_invoices WHERE type_code = 1)),
    flagged AS (
        SELECT *, ((type_code = 1 AND voucher_id IN (SELECT voucher_id FROM matched))
            OR (type_code = 0 AND voucher_id IN (SELECT target_voucher_id FROM matched))) IS TRUE AS is_paired
        FROM listed_invoices)
SELECT line_id AS invoice_id, coalesce(amount, 0) AS invoice_amount, coalesce(paid, 0) AS payments,
    coalesce(adjusted, 0) AS adjustments, -coalesce(netted, 0) AS netting,
    invoice_amount + payments + adjustments + netting AS remaining,
    if(is_posted, remaining, 0) AS remaining_posted, remaining - remaining_posted AS remaining_unposted,
    is_paired, remaining <> 0 AND NOT is_paired AS is_open
FROM flagged LEFT JOIN moved ON moved.invoice_id = line_id
