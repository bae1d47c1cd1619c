-- uses: live_wells
WITH latest AS (
    SELECT record_id, trim(entry.name, ' ') AS name, nullif(trim(entry.value, ' '), '') AS value
    FROM (SELECT record_id, unnest(user_fields) AS entry, generate_subscripts(user_fields, 1) AS place FROM live_wells)
    QUALIFY row_number() OVER (PARTITION BY record_id, name ORDER BY entry.set_at DESC NULLS LAST, place DESC) = 1)
SELECT record_id, max(value) FILTER (name = 'UF-SEARCH KEY') AS search_key,
    max(value) FILTER (name = 'UF-PV FIELD') AS field_name
FROM live_wells LEFT JOIN latest USING (record_id)
WHERE kind = 'accounting'
GROUP BY record_id
