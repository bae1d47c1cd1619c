-- uses: golden_wells, well_sources
SELECT eid,
    CASE WHEN state = 'TX' AND county IN ('Ashvane', 'Brimlock') THEN 'Permian Basin' ELSE coalesce(
        MAP {'MS': 'Mississippi', 'LA': 'Louisiana', 'PA': 'Appalachian Basin', 'AR': 'Arkansas'}[state], 'Other')
        END AS basin,
    CASE WHEN regexp_matches(upper(well_name), 'SWD|DISPOSAL') THEN 'SWD'
        WHEN contains(upper(well_name), 'INJ') OR status = 'INJECTING' THEN 'Injector'
        WHEN lateral_ft >= 3000 OR t.stages >= 10 THEN 'Horizontal'
        WHEN contains(upper(well_name), 'UNIT') THEN 'Unit Well'
        WHEN regexp_matches(upper(well_name), '[0-9]+[MW]?X?H(-[A-Z0-9]+)?$|H-LL|H-SL') THEN 'Horizontal'
        WHEN accounting_id IS NOT NULL THEN 'Vertical/Conventional' ELSE 'Other' END AS well_type,
    5 + 25 * (well_code IS NOT NULL)::INT + 5 * ((state IS NOT NULL)::INT + (county IS NOT NULL)::INT)
        + 10 * ((api_10 IS NOT NULL)::INT + (well_name IS NOT NULL)::INT + (is_operated IS NOT NULL)::INT
            + (latitude IS NOT NULL)::INT + (spud_date IS NOT NULL)::INT
            + (coalesce(a.status, p.status) IS NOT NULL)::INT) AS completeness,
    if(coalesce(d.latitude, p.latitude, l.latitude) IS NULL AND latitude IS NOT NULL, 20, 0)
        + if(coalesce(l.api_10, a.api_10, d.api_10, p.api_10) IS NULL AND api_10 IS NOT NULL, 15, 0)
        + if(name_source = 'third_party', 15, 0) + if(d.spud_date IS NULL AND spud_date IS NOT NULL, 15, 0)
        + if(l.lateral_ft IS NULL AND lateral_ft IS NOT NULL, 15, 0)
        + if(t.stages IS NOT NULL AND planning_id IS NULL, 20, 0) AS reliance
FROM golden_wells JOIN well_sources USING (eid)
