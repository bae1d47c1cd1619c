-- uses: live_decks
WITH last_revisions AS (
    FROM live_decks WHERE kind = 'revision'
    QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY revision_number DESC NULLS LAST, node_id DESC) = 1),
kept AS (
    SELECT s.node_id AS set_id, d.effective_date, s.well_id, s.deck_type, s.product,
        arg_max(r.node_id, d.node_id) AS revision_id
    FROM live_decks s
    JOIN live_decks d ON d.parent_id = s.node_id AND d.kind = 'deck' AND d.effective_date IS NOT NULL
    JOIN last_revisions r ON r.parent_id = d.node_id
    WHERE s.kind = 'set'
    GROUP BY ALL),
steps AS (SELECT *, lag(revision_id) OVER (PARTITION BY set_id ORDER BY effective_date) AS prior_id FROM kept),
compared AS (
    SELECT set_id, k.effective_date, owner_id, company_id, interest_type, k.well_id, k.deck_type, k.product, prior_id,
        sum(coalesce(decimal_interest, 0)) FILTER (parent_id = prior_id) AS prior_interest,
        sum(coalesce(decimal_interest, 0)) FILTER (parent_id = revision_id) AS new_interest
    FROM (SELECT *, unnest([revision_id, prior_id]) AS either_id FROM steps) k
    JOIN live_decks ON parent_id = either_id AND kind = 'participant' AND is_memo IS NOT TRUE
    GROUP BY ALL)
SELECT * EXCLUDE (prior_id),
    CASE WHEN prior_id IS NULL THEN 'opening' WHEN prior_interest IS NULL THEN 'joined'
        WHEN new_interest IS NULL THEN 'left' WHEN new_interest - prior_interest > 5e-10 THEN 'increased'
        WHEN prior_interest - new_interest > 5e-10 THEN 'decreased' END AS change_type,
    coalesce(sum(new_interest) OVER (PARTITION BY set_id, effective_date), 0) AS deck_total
FROM compared
QUALIFY change_type IS NOT NULL
