-- uses: live_decks, live_masters, golden_wells
SELECT p.node_id AS participant_id, s.node_id AS set_id, s.deck_type, s.well_id, eid, s.product, d.effective_date,
    r.revision_number, p.owner_id, o.name AS owner_name, p.company_id, p.interest_type, p.decimal_interest,
    p.is_memo IS TRUE AS is_memo
FROM live_decks p
LEFT JOIN live_decks r ON r.kind = 'revision' AND r.node_id = p.parent_id
LEFT JOIN live_decks d ON d.kind = 'deck' AND d.node_id = r.parent_id
LEFT JOIN live_decks s ON s.kind = 'set' AND s.node_id = d.parent_id
LEFT JOIN live_masters o ON o.kind = 'owner' AND o.master_id = p.owner_id
LEFT JOIN golden_wells ON accounting_id = s.well_id
WHERE p.kind = 'participant'
