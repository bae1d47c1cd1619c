SELECT * REPLACE (try_cast(properties AS JSON) AS properties)
FROM outside_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY synced_at DESC) = 1 AND is_deleted IS NOT TRUE
