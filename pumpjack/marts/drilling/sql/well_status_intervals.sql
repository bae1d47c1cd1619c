-- uses: live_drilling
SELECT idrec, well_id, status, started_at::DATE AS valid_from,
    lead(started_at::DATE) OVER (PARTITION BY well_id ORDER BY started_at, idrec) - 1 AS valid_to,
    (row_number() OVER (PARTITION BY well_id ORDER BY started_at DESC, idrec DESC))::INT AS status_rank,
    status_rank = 1 AS is_current
FROM live_drilling
WHERE kind = 'status' AND well_id IS NOT NULL AND started_at IS NOT NULL
