-- uses: live_decks
SELECT node_id AS participant_id, parent_id AS revision_id, owner_id, company_id, decimal_interest,
    CASE WHEN effective_date = DATE '2999-01-01' THEN DATE '9999-12-31'
        WHEN effective_date NOT IN (DATE '1899-12-31', DATE '1900-01-01') THEN effective_date END AS valid_from,
    CASE WHEN close_date = DATE '2999-01-01' THEN DATE '9999-12-31'
        WHEN close_date NOT IN (DATE '1899-12-31', DATE '1900-01-01') THEN close_date END AS valid_to
FROM live_decks
WHERE kind = 'participant' AND (valid_from IS NULL OR valid_from <= DATE '2025-07-01')
    AND (valid_to IS NULL OR valid_to >= DATE '2025-07-01')
