-- uses: live_outside, live_wells, benchmark_wells
WITH
    pumped AS (
        SELECT nullif(trim(api_14, ' '), '') AS api,
            if(nullif(trim(type_name, ' '), '') IS NULL, 'Unknown', list_filter([
                ['friction', 'Friction Reduction'], ['viscosit', 'Viscosity Control'], ['biocide', 'Biocide'],
                ['scale', 'Scale Control'], ['corrosion', 'Corrosion Control'], ['proppant|sand', 'Proppant'],
                ['flowback', 'Flowback Aid'], ['', 'Other']],
                lambda rule: regexp_matches(lower(type_name), rule[1]))[1][2]) AS purpose,
            count(*) AS line_items, sum(mass_lb) AS mass
        FROM (SELECT peer_material.* FROM live_outside WHERE kind = 'peer_material')
        WHERE mass_lb IS NOT NULL AND api IS NOT NULL GROUP BY api, purpose),
    best AS (
        SELECT DISTINCT ON (api_14) api_14, lateral_ft, first_year_oil_bbl AS oil
        FROM live_wells JOIN benchmark_wells USING (record_id) ORDER BY quality_score DESC, record_id DESC)
SELECT api AS api_14, purpose, line_items, mass AS mass_lb,
    CASE WHEN mass > 10000 THEN 'Very High Mass' WHEN mass > 1000 THEN 'High Mass' WHEN mass > 100 THEN 'Medium Mass'
        WHEN mass > 0 THEN 'Low Mass' WHEN mass = 0 THEN 'Zero Mass' ELSE 'Other' END AS mass_class,
    CASE WHEN mass > 0 AND lateral_ft > 0 THEN mass / lateral_ft END AS lb_per_ft,
    CASE WHEN oil > 150000 THEN 'Very High First Year' WHEN oil > 75000 THEN 'High First Year'
        WHEN oil > 25000 THEN 'Medium First Year' WHEN oil > 0 THEN 'Low First Year'
        WHEN oil = 0 THEN 'No First Year Oil' WHEN oil < 0 THEN 'Other' ELSE 'Unknown' END AS first_year_class
FROM pumped LEFT JOIN best ON best.api_14 = api
