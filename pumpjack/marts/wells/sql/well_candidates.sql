-- uses: well_winners
SELECT kind, match_key, record_id, contenders FROM well_winners
