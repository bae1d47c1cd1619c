-- uses: live_outside
WITH parties AS (
    SELECT record_id, kind, nullif(trim(COLUMNS(* EXCLUDE (record_id, kind)), ' '), '')
    FROM (
        SELECT record_id, kind, properties ->> 'NAME' AS name, properties ->> 'FIRSTNAME' AS first_name,
            properties ->> 'LASTNAME' AS last_name, properties ->> 'EMAIL' AS email,
            properties ->> 'ASSOCIATEDCOMPANYID' AS company_id, properties ->> 'ADDRESS' AS address,
            properties ->> 'CITY' AS city, properties ->> 'STATE' AS state
        FROM live_outside))
SELECT coalesce(p.record_id, c.record_id) AS record_id, if(p.record_id IS NULL, 'company_only', 'contact') AS owner_source,
    if(p.record_id IS NULL, c.name, coalesce(p.first_name || ' ' || p.last_name, p.email)) AS full_name, p.email,
    c.name AS company_name, coalesce(c.address, p.address) AS address, coalesce(c.city, p.city) AS city,
    coalesce(c.state, p.state) AS state,
    CASE WHEN regexp_matches(lower(c.name), 'llc|l\.l\.c') THEN 'LLC'
        WHEN regexp_matches(lower(c.name), 'trust|revocable| tr$| tr\.$') THEN 'Trust'
        WHEN contains(lower(c.name), 'estate') THEN 'Estate'
        WHEN regexp_matches(lower(c.name) || ' ', 'l\.p\.| lp[ ,]') THEN 'LP'
        WHEN regexp_matches(lower(c.name), 'inc|corp') THEN 'Corporation'
        WHEN c.name IS NOT NULL THEN 'Individual' END AS legal_form
FROM (FROM parties WHERE kind = 'crm_contact') p
FULL JOIN (FROM parties WHERE kind = 'crm_company') c ON c.record_id = p.company_id
