-- uses: live_ledger, account_classes
SELECT company_id, date_trunc('month', journal_date)::DATE AS journal_month, interest_type,
    commodity AS commodity_type, expense_class, count(*) AS line_count,
    sum(greatest(g.net_value, 0)) AS debits, -sum(least(g.net_value, 0)) AS credits,
    coalesce(sum(g.net_value), 0) AS net_value
FROM live_ledger g LEFT JOIN account_classes USING (account_id)
WHERE is_posted
GROUP BY ALL
