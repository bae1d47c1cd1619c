-- uses: live_ledger, live_masters
WITH at_close AS (
    FROM ledger_lines WHERE synced_at < DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY gl_id ORDER BY synced_at DESC) = 1 AND op <> 'd'),
lines AS (
    SELECT gl_id, c.code AS company_code, a.main_account, a.sub_account,
        date_trunc('month', journal_date)::DATE AS journal_month, max(was) AS was, max(now) AS now
    FROM (SELECT *, coalesce(net_value, 0) AS was FROM at_close
          UNION ALL BY NAME SELECT *, coalesce(net_value, 0) AS now FROM live_ledger)
    LEFT JOIN live_masters c ON c.kind = 'company' AND c.master_id = company_id
    LEFT JOIN live_masters a ON a.kind = 'account' AND a.master_id = account_id
    WHERE is_posted AND journal_date < DATE '2025-01-01' GROUP BY ALL)
SELECT company_code, main_account, sub_account, journal_month,
    count(*) FILTER (was IS NULL) AS added_lines,
    count(*) FILTER (now IS NULL) AS removed_lines,
    count(*) FILTER (was <> now) AS revalued_lines,
    sum(if(was IS NULL, now, 0)) AS added_change,
    sum(if(now IS NULL, -was, 0)) AS removed_change,
    coalesce(sum(now - was), 0) AS revalued_change,
    added_change + removed_change + revalued_change AS net_change
FROM lines WHERE was IS DISTINCT FROM now GROUP BY company_code, main_account, sub_account, journal_month
