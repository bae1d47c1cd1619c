-- uses: well_spine, well_winners, well_vocabularies
WITH best AS (
    SELECT w.*, v.state AS standard_state, v.status AS standard_status
    FROM well_winners w JOIN well_vocabularies v USING (record_id))
SELECT s.eid, a, l, d, p, t
FROM well_spine s
LEFT JOIN best a ON a.kind = 'accounting' AND a.match_key = s.eid
LEFT JOIN best l ON l.kind = 'planning' AND l.match_key = s.eid
LEFT JOIN best d ON d.kind = 'drilling' AND d.match_key = s.eid
LEFT JOIN best p ON p.kind = 'production' AND p.match_key = s.eid
LEFT JOIN best t ON t.kind = 'third_party' AND t.match_key = s.match_api_10
