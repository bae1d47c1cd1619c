-- uses: interest_history
SELECT DISTINCT ON (well_id, owner_id, deck_type, interest_type)
    well_id, owner_id, deck_type, interest_type, participant_id, effective_date, revision_number, decimal_interest
FROM interest_history
WHERE well_id IS NOT NULL AND owner_id IS NOT NULL AND NOT is_memo
ORDER BY effective_date DESC NULLS LAST, revision_number DESC NULLS LAST, participant_id DESC
