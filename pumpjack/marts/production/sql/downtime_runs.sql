-- uses: live_entries
WITH marked AS (
    SELECT idrec, idrecparent AS completion_id, code_1, code_2, code_3, dttm::DATE AS first_day,
        dttm_end::DATE AS last_day, 24 * coalesce(duration_total, duration, 0) AS hours,
        (lower(entry_type) = 'single day' AND dttm::DATE - lag(dttm::DATE) OVER (
            PARTITION BY idrecparent, code_1, code_2, code_3 ORDER BY dttm::DATE NULLS LAST, idrec) = 1)
            IS NOT TRUE AS starts_run
    FROM live_entries WHERE kind = 'downtime')
SELECT *, sum(starts_run::INT) OVER (ORDER BY completion_id, code_1, code_2, code_3, first_day NULLS LAST, idrec) AS run
FROM marked
