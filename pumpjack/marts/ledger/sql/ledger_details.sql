-- uses: live_ledger, live_masters, live_wells, live_decks, chart_of_accounts
SELECT gl_id, company.code AS company_code, account.main_account, account.sub_account, account.category,
    afe.code AS afe_code, well.well_code, deck.effective_date AS deck_effective_date,
    ['Company', 'Owner', 'Purchaser', 'Vendor', 'Well'][list_position([location_company_id IS NULL,
        location_owner_id IS NULL, location_purchaser_id IS NULL, location_vendor_id IS NULL,
        location_well_id IS NULL], false)] AS location_type,
    coalesce(lc.code, lo.code, lp.code, lv.code, lw.well_code) AS location_code,
    coalesce(lc.name, lo.name, lp.name, lv.name, lw.well_name) AS location_name,
    ['Company', 'Owner', 'Purchaser', 'Vendor'][list_position([entity_company_id IS NULL, entity_owner_id IS NULL,
        entity_purchaser_id IS NULL, entity_vendor_id IS NULL], false)] AS entity_type,
    coalesce(ec.code, eo.code, ep.code, ev.code) AS entity_code,
    coalesce(ec.name, eo.name, ep.name, ev.name) AS entity_name,
    journal_date, date_trunc('month', journal_date)::DATE AS journal_month,
    date_trunc('month', accrual_date)::DATE AS accrual_month, date_trunc('month', cash_date)::DATE AS cash_month,
    timezone('America/Chicago', timezone('UTC', posted_at)) AS posted_at_local,
    coalesce(nullif(description, '.'), 'No Description') AS description,
    currency_id IS NULL AS is_currency_defaulted, is_posted,
    coalesce(gross_value, 0) AS gross_value, coalesce(net_value, 0) AS net_value,
    coalesce(gross_volume, 0) AS gross_volume, coalesce(net_volume, 0) AS net_volume
FROM live_ledger g
LEFT JOIN chart_of_accounts account USING (account_id)
LEFT JOIN live_masters company ON company.kind = 'company' AND company.master_id = g.company_id
LEFT JOIN live_masters afe ON afe.kind = 'afe' AND afe.master_id = afe_id
LEFT JOIN live_wells well ON well.kind = 'accounting' AND well.record_id = g.well_id
LEFT JOIN live_decks revision ON revision.kind = 'revision' AND revision.node_id = deck_revision_id
LEFT JOIN live_decks deck ON deck.kind = 'deck' AND deck.node_id = revision.parent_id
LEFT JOIN live_masters lc ON lc.kind = 'company' AND lc.master_id = location_company_id
LEFT JOIN live_masters lo ON lo.kind = 'owner' AND lo.master_id = location_owner_id
LEFT JOIN live_masters lp ON lp.kind = 'purchaser' AND lp.master_id = location_purchaser_id
LEFT JOIN live_masters lv ON lv.kind = 'vendor' AND lv.master_id = location_vendor_id
LEFT JOIN live_wells lw ON lw.kind = 'accounting' AND lw.record_id = location_well_id
LEFT JOIN live_masters ec ON ec.kind = 'company' AND ec.master_id = entity_company_id
LEFT JOIN live_masters eo ON eo.kind = 'owner' AND eo.master_id = entity_owner_id
LEFT JOIN live_masters ep ON ep.kind = 'purchaser' AND ep.master_id = entity_purchaser_id
LEFT JOIN live_masters ev ON ev.kind = 'vendor' AND ev.master_id = entity_vendor_id
