-- uses: well_sources, well_vocabularies, golden_wells, first_production
SELECT s.eid, coalesce(shape.configuration, 'UNKNOWN') AS configuration, lift.lift_method,
    coalesce(d.operator_name, p.operator_name, t.operator_name) AS operator_name,
    coalesce(l.measured_ft, t.measured_ft) AS measured_ft, coalesce(l.vertical_ft, t.vertical_ft) AS vertical_ft,
    name_source,
    coalesce(list_filter([l, a, d, p], lambda record: record.api_10 IS NOT NULL)[1].kind, t.kind) AS api_source,
    list_filter([p, a, t, l], lambda record: record.status IS NOT NULL)[1].kind AS status_source,
    list_filter([d, p, l, t], lambda record: record.latitude IS NOT NULL)[1].kind AS coordinates_source,
    list_filter([d, t], lambda record: record.spud_date IS NOT NULL)[1].kind AS spud_source,
    list_filter([l, t], lambda record: record.lateral_ft IS NOT NULL)[1].kind AS lateral_source,
    coalesce(list_filter([p, d, l], lambda record: record.is_operated IS NOT NULL)[1].kind,
        if(operator_name IS NULL, NULL, 'inferred_from_operator')) AS operated_source,
    CASE g.first_production_date WHEN f.first_producing_date THEN 'production'
        WHEN d.first_production_date THEN 'drilling'
        WHEN t.first_production_date THEN 'third_party' END AS first_production_source
FROM well_sources s
JOIN golden_wells g USING (eid)
LEFT JOIN first_production f ON f.unit_id = g.unit_id
LEFT JOIN well_vocabularies shape ON shape.record_id = if(d.configuration IS NULL, t.record_id, d.record_id)
LEFT JOIN well_vocabularies lift ON lift.record_id = if(p.lift_method IS NULL, t.record_id, p.record_id)
