-- uses: well_sources
SELECT eid,
    (upper(l.well_name) <> upper(a.well_name)) IS TRUE AS name_conflict,
    (l.api_10 <> a.api_10) IS TRUE AS api_conflict,
    (l.is_operated <> a.is_operated) IS TRUE AS operated_conflict,
    (upper(l.state) <> upper(a.state) OR upper(regexp_replace(l.county, ' *\([A-Z]{2}\)$', '')) <> upper(a.county))
        IS TRUE AS location_conflict,
    if(api_conflict OR operated_conflict, 'HIGH', 'MEDIUM') AS priority,
    concat_ws('; ', if(name_conflict, 'Well name mismatch', NULL), if(api_conflict, 'API number mismatch', NULL),
        if(operated_conflict, 'Operated status mismatch', NULL), if(location_conflict, 'State/County mismatch', NULL))
        AS description
FROM well_sources
WHERE name_conflict OR api_conflict OR operated_conflict
