-- uses: document_words
-- Compares every two documents that share a shingle, so it suits samples only.
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', lag(word, 4) OVER w, lag(word, 3) OVER w, lag(word, 2) OVER w, lag(word) OVER w, word) AS shingle
    FROM document_words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place >= least(count(*) OVER (PARTITION BY doc_id), 5)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT b, reached FROM reach JOIN links ON a = doc_id
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
