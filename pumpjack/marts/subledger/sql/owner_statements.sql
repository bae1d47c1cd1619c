-- uses: live_subledger, live_masters
SELECT party_id AS owner_id, date_trunc('month', entry_date)::DATE AS statement_month, o.name AS owner_name,
    coalesce(sum(amount) FILTER (l.kind = 'revenue'), 0) AS revenue,
    coalesce(sum(amount) FILTER (l.kind = 'billing'), 0) AS billed, revenue - billed AS net,
    sum(net) OVER (PARTITION BY party_id ORDER BY statement_month) AS running_net, count(DISTINCT well_id) AS wells
FROM live_subledger l LEFT JOIN live_masters o ON o.kind = 'owner' AND o.master_id = party_id
WHERE l.kind IN ('revenue', 'billing') AND party_id IS NOT NULL AND entry_date IS NOT NULL
GROUP BY party_id, statement_month, o.name
