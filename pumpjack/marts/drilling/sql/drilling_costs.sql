-- uses: drilling_with_eids, live_drilling
SELECT c.idrec, r.job_id, j.category AS job_category, eid, r.started_at::DATE AS report_date,
    c.category AS spend_category, c.name AS vendor_name, c.cost,
    greatest(c.synced_at, r.synced_at, j.synced_at) AS changed_at
FROM drilling_with_eids c
LEFT JOIN live_drilling r ON r.kind = 'report' AND r.idrec = c.parent_id
LEFT JOIN live_drilling j ON j.kind = 'job' AND j.idrec = r.job_id
WHERE c.kind = 'cost'
