WITH raw AS (
    SELECT *, (synced_at >= TIMESTAMP '2025-01-01')::INT + (synced_at >= TIMESTAMP '2025-06-01')::INT AS load
    FROM planning_docs),
loaded AS (
    SELECT m.doc_id, m.load, m.is_deleted, m.econ, m.synced_at,
        if(o.is_deleted, NULL, o.well_id) AS well_id, if(o.is_deleted, NULL, o.run_at) AS run_at
    FROM raw m LEFT JOIN raw o ON o.kind = 'one_liner' AND o.doc_id = m.parent_id AND o.load <= m.load
    WHERE m.kind = 'econ_month'
    QUALIFY row_number() OVER (PARTITION BY m.doc_id, m.load ORDER BY m.synced_at DESC, o.synced_at DESC) = 1),
since_last_delete AS (
    FROM loaded QUALIFY load > max(if(is_deleted, load, -1)) OVER (PARTITION BY doc_id))
SELECT doc_id, first(well_id ORDER BY load) AS well_id, first(econ.month ORDER BY load) AS econ_month,
    first(econ.gross_boe ORDER BY load) AS gross_boe, first(econ.oil_revenue ORDER BY load) AS oil_revenue,
    first(econ.gas_revenue ORDER BY load) AS gas_revenue, first(econ.capex ORDER BY load) AS capex,
    last(run_at ORDER BY load) AS run_at, max(synced_at) AS synced_at
FROM since_last_delete
GROUP BY doc_id
