-- uses: live_ledger, live_masters
SELECT company_id, account_id, date_trunc('month', journal_date)::DATE AS journal_month, voucher_id, source_module,
    c.code AS company_code, a.code AS account_code, count(*) AS line_count,
    sum(if(is_posted AND net_value > 0, net_value, 0)) AS debits,
    sum(if(is_posted AND net_value < 0, -net_value, 0)) AS credits,
    sum(if(is_posted, 0, coalesce(net_value, 0))) AS unposted_value, max(posted_at) AS last_posted_at,
    max(lines) FILTER (voucher_id IS NOT NULL) AS voucher_lines,
    max(imbalance) FILTER (voucher_id IS NOT NULL) AS voucher_imbalance
FROM (
    SELECT *, count(*) OVER voucher AS lines, sum(coalesce(net_value, 0)) OVER voucher AS imbalance
    FROM live_ledger WINDOW voucher AS (PARTITION BY voucher_id))
LEFT JOIN live_masters c ON c.kind = 'company' AND c.master_id = company_id
LEFT JOIN live_masters a ON a.kind = 'account' AND a.master_id = account_id
GROUP BY ALL
