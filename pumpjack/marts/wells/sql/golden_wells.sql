-- uses: well_sources, first_production
SELECT eid, a.record_id AS accounting_id, l.record_id AS planning_id, d.record_id AS drilling_id,
    p.record_id AS unit_id, t.record_id AS third_party_id,
    coalesce(p.well_name, d.well_name, a.well_name, l.well_name, t.well_name) AS well_name,
    list_filter([p, d, a, l, t], lambda record: record.well_name IS NOT NULL)[1].kind AS name_source,
    coalesce(l.api_10, a.api_10, d.api_10, p.api_10, t.match_key) AS api_10,
    coalesce(l.api_14, list_filter([a.api_10, d.api_10, p.api_10], lambda api: length(api) = 10)[1] || '0000', t.api_14)
        AS api_14,
    coalesce(a.well_code, d.well_code, p.well_code) AS well_code,
    coalesce(a.standard_state, l.standard_state, d.standard_state, p.standard_state, t.standard_state) AS state,
    array_to_string(list_transform(
        string_split(coalesce(a.county, regexp_replace(l.county, ' *\([A-Z]{2}\)$', ''), d.county,
            CASE WHEN upper(p.county) <> 'USA' THEN p.county END, t.county), ' '),
        lambda word: upper(word[1]) || lower(word[2:])), ' ') AS county,
    coalesce(p.standard_status, a.standard_status, t.standard_status, l.standard_status, 'UNKNOWN') AS status,
    coalesce(p.is_operated, d.is_operated, l.is_operated,
        coalesce(d.operator_name, p.operator_name, t.operator_name) ILIKE '%ostrevane%', a.is_operated) AS is_operated,
    coalesce(d.latitude, p.latitude, l.latitude, t.latitude) AS latitude,
    coalesce(d.longitude, p.longitude, l.longitude, t.longitude) AS longitude,
    coalesce(l.lateral_ft, t.lateral_ft) AS lateral_ft,
    coalesce(d.spud_date, t.spud_date) AS spud_date,
    least(d.first_production_date, t.first_production_date, f.first_producing_date) AS first_production_date
FROM well_sources LEFT JOIN first_production f ON f.unit_id = p.record_id
