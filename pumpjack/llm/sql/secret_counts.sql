-- How many secrets of each fixed shape a document holds. The token-efficiency test is not stated here.
WITH found AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(
        whole, '(?i:password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 1) AS assigned
    FROM documents
)
SELECT doc_id, len([secret FOR secret IN assigned IF length(secret) >= 6]) AS n_assign,
       len(regexp_extract_all(whole, 'AKIA[A-Z0-9]{16,}')) AS n_access,
       len(regexp_extract_all(whole, '[0-9a-f]{24,}')) AS n_hex
FROM found
