-- uses: golden_wells, well_spine, well_conflicts
WITH counts AS (
    SELECT count(*) AS total,
        count(*) FILTER (in_accounting) AS in_accounting, count(*) FILTER (in_planning) AS in_planning,
        count(*) FILTER (in_drilling) AS in_drilling, count(*) FILTER (in_production) AS in_production,
        count(*) FILTER (source_count = 1) AS sources_1, count(*) FILTER (source_count = 2) AS sources_2,
        count(*) FILTER (source_count = 3) AS sources_3, count(*) FILTER (source_count = 4) AS sources_4,
        count(priority) AS any_conflict, count(*) FILTER (name_conflict) AS name_conflict,
        count(*) FILTER (api_conflict) AS api_conflict, count(*) FILTER (operated_conflict) AS operated_conflict,
        count(api_10) AS has_api_10, count(well_name) AS has_well_name, count(well_code) AS has_well_code,
        count(is_operated) AS has_is_operated, count(state) AS has_state, count(county) AS has_county,
        count(latitude) AS has_latitude, count(spud_date) AS has_spud_date
    FROM golden_wells JOIN well_spine USING (eid) LEFT JOIN well_conflicts USING (eid))
SELECT metric, wells,
    ((20000 * wells + max(wells) OVER ()) // nullif(2 * max(wells) OVER (), 0) * 0.01)::DECIMAL(5, 2) AS share_pct
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME metric VALUE wells)
