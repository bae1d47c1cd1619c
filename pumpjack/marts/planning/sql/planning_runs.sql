-- uses: live_planning
SELECT *, (run_name IN ('Mid Year Reserves', 'Year End Reserves')) IS TRUE AS is_approved
FROM (
    SELECT project_id, run_id,
        first(d.run_name ORDER BY d.run_name IS NULL, run_at DESC NULLS LAST, doc_id DESC) AS run_name,
        max(run_at) AS last_run_at, count(DISTINCT well_id) AS wells, count(*) FILTER (kind = 'forecast') AS forecasts,
        count(*) FILTER (kind = 'series') AS series, count(*) FILTER (kind = 'one_liner') AS one_liners
    FROM live_planning d WHERE kind IN ('forecast', 'series', 'one_liner') AND run_id IS NOT NULL
    GROUP BY project_id, run_id)
