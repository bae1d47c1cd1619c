-- uses: golden_wells, live_drilling
WITH
    setting AS (
        SELECT DISTINCT ON (well_id) well_id, lower(category) AS method, lower(remark) AS objective
        FROM live_drilling WHERE kind = 'setting' AND coalesce(category, remark) IS NOT NULL
        ORDER BY ended_at DESC NULLS FIRST, started_at DESC NULLS LAST, idrec DESC),
    hole AS (
        SELECT eid, drilling_id AS well_id, count(*) FILTER (kind = 'tubing' AND ended_at IS NULL) AS tubing_in_hole,
            count(*) FILTER (kind = 'rod' AND ended_at IS NULL) AS rods_in_hole,
            count(*) FILTER (kind = 'casing' AND ended_at IS NULL) AS casing_in_hole,
            coalesce(sum(quantity) FILTER (kind = 'perforation'), 0)::BIGINT AS shots,
            count(*) FILTER (kind = 'tubing' AND remark ILIKE '%esp%') AS esp_strings
        FROM golden_wells
        LEFT JOIN live_drilling d ON well_id = drilling_id AND (d.status IS NULL OR lower(d.status) = 'actual')
        WHERE drilling_id IS NOT NULL GROUP BY eid, drilling_id),
    evidence AS (
        SELECT hole.*,
            CASE WHEN 'rodpump' IN method THEN 'Rod Pump' WHEN 'esp' IN method THEN 'ESP'
                WHEN 'gaslift' IN method THEN 'Gas Lift' WHEN 'plunger' IN method THEN 'Plunger'
                WHEN 'flow' IN method THEN 'Flowing' END AS declared,
            CASE WHEN rods_in_hole > 0 THEN 'Rod Pump' WHEN esp_strings > 0 THEN 'ESP'
                WHEN tubing_in_hole > 0 THEN 'Non-Rod (Flowing/Other)' END AS installed,
            CASE WHEN 'esp' IN objective THEN 'ESP' WHEN regexp_matches(objective, 'gas ?lift') THEN 'Gas Lift'
                WHEN 'plunger' IN objective THEN 'Plunger' WHEN 'rod' IN objective THEN 'Rod Pump'
                WHEN 'flow' IN objective THEN 'Flowing' END AS intended
        FROM hole LEFT JOIN setting USING (well_id))
SELECT eid, tubing_in_hole, rods_in_hole, casing_in_hole, shots,
    coalesce(declared, installed, intended, 'Unknown') AS lift_type,
    CASE WHEN declared IS NOT NULL THEN 'method' WHEN installed IS NOT NULL THEN 'equipment'
        WHEN intended IS NOT NULL THEN 'objective' ELSE 'none' END AS lift_source
FROM evidence
