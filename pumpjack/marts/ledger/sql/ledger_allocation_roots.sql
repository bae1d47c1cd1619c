-- uses: live_ledger
WITH RECURSIVE walk (gl_id, path, next_id) AS (
    SELECT gl_id, [gl_id], allocation_parent_id FROM live_ledger WHERE allocation_parent_id IS NOT NULL
    UNION ALL
    SELECT w.gl_id, list_append(path, p.gl_id), p.allocation_parent_id
    FROM walk w JOIN live_ledger p ON p.gl_id = next_id WHERE NOT list_contains(path, next_id))
SELECT w.gl_id,
    CASE WHEN next_id IS NULL THEN 'root' WHEN list_contains(path, next_id) THEN 'cycle' ELSE 'broken' END AS outcome,
    if(outcome = 'cycle', NULL, path[-1]) AS root_id, if(outcome = 'cycle', NULL, len(path) - 1)::INT AS depth,
    if(outcome = 'cycle', NULL, r.net_value) AS root_net_value
FROM walk w JOIN live_ledger r ON r.gl_id = path[-1]
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY w.gl_id)
