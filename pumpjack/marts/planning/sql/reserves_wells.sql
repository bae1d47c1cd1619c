-- uses: run_months, planning_wells
SELECT well_id, project_id, well_name, count(DISTINCT run_id) AS runs, count(*) AS months, total_depth_ft, well_class
FROM run_months JOIN planning_wells USING (well_id)
WHERE run_name IN ('Mid Year Reserves', 'Year End Reserves')
GROUP BY ALL
