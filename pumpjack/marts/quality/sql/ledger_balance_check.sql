-- uses: live_ledger
SELECT company_id, journal_date, count(*) AS line_count, sum(greatest(net_value, 0)) AS debits,
    sum(greatest(-net_value, 0)) AS credits, abs(debits - credits) AS imbalance
FROM live_ledger
WHERE is_posted
GROUP BY company_id, journal_date
HAVING imbalance > 0.01
