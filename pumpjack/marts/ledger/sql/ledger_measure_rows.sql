-- uses: live_ledger, live_masters
WITH posted AS (
    SELECT g.*, a.main_account AS main, a.sub_account AS sub, c.code AS company_code
    FROM live_ledger g
    JOIN live_masters a ON a.kind = 'account' AND a.master_id = account_id
    JOIN live_masters c ON c.kind = 'company' AND c.master_id = company_id
    WHERE is_posted)
SELECT gl_id, 'volume' AS measure, main || '-' || sub || '-Vol' AS account_key, company_code, journal_date,
    coalesce(gross_volume, 0) AS gross, coalesce(net_volume, 0) AS net
FROM posted WHERE main SIMILAR TO '70[1-3]' AND sub SIMILAR TO '[1-5]'
UNION ALL
SELECT gl_id, 'value', main || '-' || sub, company_code, journal_date, coalesce(gross_value, 0), coalesce(net_value, 0)
FROM posted
WHERE main SIMILAR TO '31[0-8]|328|70[1-5]|715|80[267]|8[3-7]0|90[013]|935' AND company_code NOT IN ('705', '801', '900')
