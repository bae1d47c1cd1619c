-- uses: live_wells, benchmark_wells
SELECT w.*, b.quality_score,
    CASE
        WHEN kind = 'accounting' AND record_type = 'W' AND well_code NOT LIKE 'ULG%' THEN right(well_code, 6)
        WHEN kind = 'planning' AND record_type = 'company' THEN eid
        WHEN kind = 'drilling' AND length(eid) = 6 THEN eid
        WHEN kind = 'production' AND sub_type ILIKE '%well%' AND status <> 'INACTIVE' THEN eid
        WHEN kind = 'third_party' AND quality_score >= 50 THEN left(api_14, 10)
    END AS match_key
FROM live_wells w LEFT JOIN benchmark_wells b USING (record_id)
WHERE match_key IS NOT NULL
