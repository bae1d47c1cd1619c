-- uses: golden_wells, well_classes, well_user_fields
SELECT accounting_id AS well_id, eid, well_code, well_name, api_10, basin, state, county, well_type,
    CASE WHEN is_operated THEN 'OPERATED' WHEN NOT is_operated THEN 'NON-OPERATED' END AS operated_status,
    coalesce(MAP {'PRODUCING': 'Producing', 'SHUT_IN': 'Shut In', 'PLUGGED_ABANDONED': 'Plugged & Abandoned',
        'TEMP_ABANDONED': 'Temporarily Abandoned', 'PLANNED': 'Planned', 'INJECTING': 'Injector',
        'SOLD': 'Sold'}[status], 'Other') AS activity_status,
    search_key, field_name, spud_date, first_production_date
FROM golden_wells JOIN well_classes USING (eid) JOIN well_user_fields ON record_id = accounting_id
