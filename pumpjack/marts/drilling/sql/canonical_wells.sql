-- uses: live_wells, live_drilling
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind, well_id ORDER BY started_at DESC NULLS LAST, idrec DESC) AS place
    FROM live_drilling)
SELECT record_id AS well_id, well_name, b.idrec AS wellbore_id, b.depth_m / 0.3048 AS wellbore_depth_ft,
    l.status AS latest_status, l.started_at AS latest_status_at, p.status AS prior_status, p.started_at AS prior_status_at
FROM live_wells w
LEFT JOIN ranked b ON b.well_id = record_id AND b.kind = 'wellbore' AND b.place = 1
LEFT JOIN ranked l ON l.well_id = record_id AND l.kind = 'status' AND l.place = 1
LEFT JOIN ranked p ON p.well_id = record_id AND p.kind = 'status' AND p.place = 2
WHERE w.kind = 'drilling'
