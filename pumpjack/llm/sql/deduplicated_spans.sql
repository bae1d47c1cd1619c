-- uses: document_words
WITH windows AS (
    SELECT doc_id, place, written, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(written, ' ') OVER ahead END AS run
    FROM document_words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(written, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
