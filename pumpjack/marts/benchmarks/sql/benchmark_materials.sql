-- uses: live_outside
SELECT record_id,
    try_cast(regexp_extract(trim(size_text, ' '), '^[0-9.]+') AS DOUBLE) AS size_in,
    depth_ft - cement_top_ft AS cement_column_ft,
    CASE WHEN depth_ft > 0 THEN sacks / depth_ft END AS sacks_per_ft,
    CASE WHEN mass_lb > 0 THEN mass_lb / 2000 END AS short_tons,
    CASE WHEN nullif(trim(type_name, ' '), '') IS NULL THEN 'Unknown' ELSE coalesce(
        list_filter(['Surface', 'Intermediate', 'Production', 'Liner', 'Conductor'],
            lambda class: contains(lower(type_name), lower(class)))[1], 'Other') END AS type_class,
    CASE WHEN depth_ft IS NULL THEN 'Unknown' WHEN depth_ft <= 500 THEN 'Shallow' WHEN depth_ft <= 2000 THEN 'Medium'
        WHEN depth_ft <= 5000 THEN 'Deep' ELSE 'Very Deep' END AS depth_class
FROM (SELECT record_id, peer_material.* FROM live_outside WHERE kind = 'peer_material')
