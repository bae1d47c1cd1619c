-- uses: live_allocations
SELECT idrecunit AS unit_id, min(dttm::DATE) AS first_record_date,
    min(dttm::DATE) FILTER (volprodallocgas > 0
        OR coalesce(volprodallocoil, 0) + coalesce(volprodalloccond, 0) + coalesce(volprodallocngl, 0) > 0)
        AS first_producing_date
FROM live_allocations
WHERE idrecunit IS NOT NULL AND dttm IS NOT NULL
GROUP BY idrecunit
