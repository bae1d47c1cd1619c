-- uses: company_interest
WITH held AS (
    SELECT eid, company_id, max(interest_pct) FILTER (measure = 'WI') AS w,
        [max(interest_pct) FILTER (measure = 'NRI' AND product IN ('OIL', 'All Products')),
         max(interest_pct) FILTER (measure = 'NRI' AND product IN ('GAS', 'All Products')),
         max(interest_pct) FILTER (measure = 'NRI' AND product IN ('PLANT PROD', 'All Products'))] AS nris
    FROM company_interest GROUP BY ALL)
SELECT eid, company_id, coalesce(w, 0)::DECIMAL(12, 8) AS working_interest, lease[1] AS oil_lease_nri,
    lease[2] AS gas_lease_nri, lease[3] AS plant_lease_nri,
    (nris[1] = nris[2] AND nris[2] = nris[3]) IS TRUE AS nri_match
FROM (
    SELECT *, list_transform(nris, lambda n: CASE WHEN w IS NULL THEN 75
        WHEN w <> 0 AND n IS NOT NULL THEN least(100 * n::DOUBLE / w::DOUBLE, 85) END) AS lease
    FROM held)
