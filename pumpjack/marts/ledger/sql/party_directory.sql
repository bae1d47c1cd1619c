-- uses: live_masters
SELECT master_id AS party_id, kind, code, name,
    CASE WHEN kind IN ('owner', 'vendor') THEN if(is_held, 'Held', if(is_active, 'Active', 'Inactive')) END
        AS payment_status,
    CASE WHEN kind <> 'vendor' THEN NULL WHEN type_code IS NULL THEN 'No Terms'
        WHEN type_code SIMILAR TO '0[DM]' THEN 'Due Immediately'
        WHEN type_code SIMILAR TO '(7|10|14|15)D' THEN 'Net 15 or Less'
        WHEN type_code SIMILAR TO '(20|25|30)D|1M' THEN 'Net 30' WHEN type_code SIMILAR TO '[34]5D' THEN 'Net 45'
        WHEN type_code = '60D' THEN 'Net 60' ELSE 'Other' END AS terms_class
FROM live_masters
WHERE kind IN ('company', 'owner', 'vendor', 'purchaser')
