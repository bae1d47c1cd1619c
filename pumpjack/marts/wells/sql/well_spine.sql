-- uses: well_contenders
SELECT match_key AS eid,
    bool_or(kind = 'accounting') AS in_accounting, bool_or(kind = 'planning') AS in_planning,
    bool_or(kind = 'drilling') AS in_drilling, bool_or(kind = 'production') AS in_production,
    count(DISTINCT kind)::INT AS source_count,
    string_agg(DISTINCT kind, ', ' ORDER BY kind) AS sources,
    max(api_10) AS match_api_10
FROM well_contenders
WHERE kind <> 'third_party'
GROUP BY match_key
