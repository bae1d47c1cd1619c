-- uses: live_wells, live_masters
SELECT u.record_id AS unit_id,
    CASE WHEN c.code = left(u.well_code, 3) THEN 'master' WHEN c.master_id IS NOT NULL THEN 'alias' ELSE 'none' END
        AS matched_by,
    c.code AS company_code,
    if(c.master_id IS NULL, u.asset_company, c.name) AS company_name,
    c.code || ': ' || c.name AS company_label
FROM live_wells u
LEFT JOIN (SELECT *, split_part(lower(name), ' ', 1) AS word FROM live_masters WHERE kind = 'company') c
    ON c.code = left(u.well_code, 3) OR (c.name IS NOT NULL AND lower(u.asset_company) IN (word, word || ' pet.'))
WHERE u.kind = 'production'
QUALIFY row_number() OVER (PARTITION BY u.record_id ORDER BY matched_by = 'master' DESC, c.master_id) = 1
