SELECT *
FROM allocations
QUALIFY row_number() OVER (PARTITION BY idrec ORDER BY synced_at DESC) = 1 AND is_deleted IS NOT TRUE
