-- uses: live_decks, live_wells, well_spine
WITH latest AS (
    SELECT s.node_id AS set_id, s.deck_type, s.well_id, s.product, d.effective_date, p.company_id, p.decimal_interest
    FROM live_decks p
    JOIN live_decks r ON r.kind = 'revision' AND r.node_id = p.parent_id
    JOIN live_decks d ON d.kind = 'deck' AND d.node_id = r.parent_id
    JOIN live_decks s ON s.kind = 'set' AND s.node_id = d.parent_id
    WHERE p.kind = 'participant' AND p.company_id IS NOT NULL AND r.revision_state = 1 AND r.close_date IS NULL
        AND s.code = '1' AND (s.deck_type = 'expense' OR (s.deck_type = 'revenue' AND r.is_imported IS NOT TRUE))
    QUALIFY d.effective_date = max(d.effective_date) OVER (PARTITION BY s.node_id))
SELECT set_id, company_id, spine.eid, if(deck_type = 'expense', 'WI', 'NRI') AS measure,
    coalesce(product, 'All Products') AS product, effective_date,
    try_cast(100 * sum(decimal_interest) AS DECIMAL(12, 8)) AS interest_pct
FROM latest
JOIN live_wells w ON w.kind = 'accounting' AND w.record_id = well_id
JOIN well_spine spine ON spine.eid = right(w.well_code, 6) AND in_planning
GROUP BY ALL
