-- uses: live_planning
SELECT m.doc_id, unnest(m.econ), o.doc_id AS one_liner_id, o.well_id, o.project_id, o.run_id, o.run_name, o.body
FROM live_planning m LEFT JOIN live_planning o ON o.kind = 'one_liner' AND o.doc_id = m.parent_id
WHERE m.kind = 'econ_month'
