-- uses: live_planning, forecast_parameters
SELECT doc_id, well_id, project_id, run_id, run_name, run_at, phase, status, p.* EXCLUDE (doc_id)
FROM live_planning JOIN forecast_parameters p USING (doc_id)
WHERE project_id IN (
    SELECT project_id FROM live_planning
    WHERE kind = 'one_liner' AND run_name IN ('Mid Year Reserves', 'Year End Reserves'))
