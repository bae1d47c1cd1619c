-- uses: drilling_with_eids
SELECT idrec, job_id, eid, category AS stimulation_type, job_id IS NOT NULL AS has_job, started_at::DATE AS start_date,
    quantity AS stages, mass_kg / 0.45359237 AS proppant_lb, volume_m3 / 0.158987294928 AS fluid_bbl,
    depth_m / 0.3048 AS treated_ft, cost
FROM drilling_with_eids
WHERE kind = 'stimulation' AND (status IS NULL OR lower(status) = 'actual')
