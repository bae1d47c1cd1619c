-- uses: live_allocations
SELECT idrecunit AS unit_id, dttm::DATE AS production_date, count(*) AS record_count, min(idrec) AS first_idrec,
    max(idrec) AS last_idrec, count(DISTINCT [volprodallocoil]) > 1 AS volumes_differ
FROM live_allocations
GROUP BY ALL
HAVING count(*) > 1
