-- uses: well_contenders
SELECT *, count(*) OVER (PARTITION BY kind, match_key) AS contenders
FROM well_contenders
QUALIFY row_number() OVER (PARTITION BY kind, match_key ORDER BY
    CASE kind WHEN 'accounting' THEN is_operated IS TRUE WHEN 'planning' THEN api_14 IS NOT NULL
        WHEN 'drilling' THEN spud_date IS NOT NULL END DESC,
    CASE kind WHEN 'accounting' THEN well_code END,
    CASE kind WHEN 'planning' THEN well_name IS NOT NULL WHEN 'drilling' THEN api_10 IS NOT NULL END DESC,
    quality_score DESC,
    CASE kind WHEN 'third_party' THEN completion_date END DESC NULLS LAST,
    record_id DESC) = 1
