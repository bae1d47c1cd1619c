-- uses: live_entries, unit_headers
SELECT idrec, idrecparent AS tank_id, header_name AS tank_name, unit_id, eid, dttm::DATE AS tank_date,
    opening / 0.158987294928 AS opening_bbl, closing / 0.158987294928 AS closing_bbl,
    closing_bbl - opening_bbl AS change_bbl
FROM live_entries LEFT JOIN unit_headers ON header_kind = 'tank' AND header_id = idrecparent
WHERE kind = 'tank_day'
