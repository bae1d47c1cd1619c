-- uses: live_ledger, live_subledger, live_decks, live_allocations, live_masters, live_wells
WITH
    parents AS (SELECT kind, master_id::TEXT AS id FROM live_masters UNION ALL SELECT kind, record_id FROM live_wells),
    children (reference, kind, ids) AS (
        SELECT 'ledger_lines.company_id', 'company', list(company_id::TEXT) FROM live_ledger
        UNION ALL SELECT 'ledger_lines.account_id', 'account', list(account_id::TEXT) FROM live_ledger
        UNION ALL SELECT 'ledger_lines.afe_id', 'afe', list(afe_id::TEXT) FROM live_ledger
        UNION ALL SELECT 'ledger_lines.well_id', 'accounting', list(well_id) FROM live_ledger
        UNION ALL SELECT 'subledger_lines.well_id', 'accounting', list(well_id) FROM live_subledger
        UNION ALL SELECT 'deck_records.owner_id', 'owner', list(owner_id::TEXT) FROM live_decks
        UNION ALL SELECT 'allocations.idrecunit', 'production', list(idrecunit) FROM live_allocations)
SELECT reference, count(c.id) AS checked_rows, count(c.id) FILTER (p.id IS NULL) AS orphan_rows,
    count(DISTINCT c.id) FILTER (p.id IS NULL) AS orphan_keys, orphan_rows = 0 AS passed
FROM (SELECT reference, kind, unnest(coalesce(ids, [NULL])) AS id FROM children) c
LEFT JOIN parents p ON p.kind = c.kind AND p.id = c.id
GROUP BY reference
