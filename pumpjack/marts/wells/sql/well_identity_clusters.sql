-- uses: live_wells
WITH RECURSIVE
    ids AS (
        SELECT record_id, kind, drilling_id, coalesce(api_10, left(api_14, 10)) AS api,
            CASE WHEN kind = 'accounting' THEN if(length(well_code) >= 6, right(well_code, 6), NULL)
                WHEN length(eid) = 6 THEN eid END AS eid
        FROM live_wells),
    drilled AS (
        SELECT x.record_id AS a, y.record_id AS b FROM ids x JOIN ids y ON x.drilling_id = y.record_id
        WHERE y.kind = 'drilling'),
    links AS (
        SELECT * FROM (
            SELECT x.record_id AS a, y.record_id AS b FROM ids x JOIN ids y USING (eid)
            UNION SELECT x.record_id, y.record_id FROM ids x JOIN ids y USING (api)
            UNION SELECT a, b FROM drilled UNION SELECT b, a FROM drilled)),
    reach (record_id, other) AS (
        SELECT record_id, record_id FROM ids UNION SELECT record_id, b FROM reach JOIN links ON a = other)
SELECT r.record_id, min(other) AS cluster_id, count(*) AS cluster_size, count(DISTINCT eid) AS eid_count
FROM reach r JOIN ids ON ids.record_id = other
GROUP BY r.record_id
