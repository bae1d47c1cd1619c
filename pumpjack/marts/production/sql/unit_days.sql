-- uses: live_allocations
SELECT idrecunit AS unit_id, dttm::DATE AS production_date, count(*) AS record_count,
    sum(coalesce(volnewprodallochcliq, 0) / 0.158987294928 + coalesce(volnewprodallocgas, 0) / 28.316846592 / 6) AS boe
FROM live_allocations
WHERE idrecunit IS NOT NULL AND dttm IS NOT NULL
GROUP BY ALL
