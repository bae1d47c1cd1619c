-- uses: live_subledger, live_decks
WITH chosen AS (
    SELECT l.line_id, l.party_id, l.decimal_interest, d.node_id AS deck_id, r.node_id AS revision_id
    FROM live_subledger l
    LEFT JOIN (live_decks s JOIN live_decks d ON d.kind = 'deck' AND d.parent_id = s.node_id)
        ON s.kind = 'set' AND s.deck_type = 'revenue' AND s.code = '1' AND s.well_id = l.well_id
        AND (s.product IS NULL OR s.product = l.product) AND d.effective_date <= l.entry_date
    LEFT JOIN live_decks r ON r.kind = 'revision' AND r.parent_id = d.node_id
    WHERE l.kind = 'revenue'
    QUALIFY row_number() OVER (PARTITION BY l.line_id ORDER BY s.product IS NULL, d.effective_date DESC,
        d.node_id DESC, r.revision_number DESC NULLS LAST, r.node_id DESC) = 1)
SELECT line_id, deck_id, c.decimal_interest, sum(p.decimal_interest) AS deck_interest,
    CASE WHEN deck_id IS NULL THEN 'no_deck' WHEN deck_interest IS NULL THEN 'not_on_deck'
        WHEN abs(c.decimal_interest - deck_interest) < 0.000000005 THEN 'ok' ELSE 'differs' END AS finding
FROM chosen c
LEFT JOIN live_decks p
    ON p.kind = 'participant' AND p.parent_id = revision_id AND p.owner_id = party_id AND p.is_memo IS NOT TRUE
GROUP BY line_id, deck_id, c.decimal_interest
