-- uses: live_field
WITH kept AS (
    FROM live_field WHERE kind = 'asset' AND object_type IS NOT NULL AND object_id IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY object_type, object_id))
SELECT a.object_type, a.object_id,
    coalesce(MAP {1: 'COMPLETION', 2: 'METER', 3: 'TANK', 4: 'EQUIPMENT', 5: 'GATHERING_SYSTEM', 6: 'ROUTE'}[a.object_type],
        'UNKNOWN_' || a.object_type) || '_' || a.object_id AS object_key,
    a.name AS asset_name, if(a.object_type = 1, a.object_id, a.completion_id) AS completion_id,
    c.name AS completion_name, r.name AS route_name
FROM kept a
LEFT JOIN kept c ON c.object_type = 1 AND c.object_id = if(a.object_type = 1, a.object_id, a.completion_id)
LEFT JOIN kept r ON r.object_type = 6 AND r.object_id = c.route_id
