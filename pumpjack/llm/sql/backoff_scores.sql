-- uses: document_words
WITH grams AS (
    SELECT doc_id, place, word, lag(word) OVER w || ' ' || word AS pair,
           lag(word, 2) OVER w || ' ' || lag(word) OVER w || ' ' || word AS triple
    FROM document_words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
           count(word) OVER (PARTITION BY word) - count(word) OVER (PARTITION BY word, doc_id) AS n1,
           count(pair) OVER (PARTITION BY pair) - count(pair) OVER (PARTITION BY pair, doc_id) AS n2,
           count(triple) OVER (PARTITION BY triple) - count(triple) OVER (PARTITION BY triple, doc_id) AS n3
    FROM grams
), predicted AS (
    SELECT doc_id, place, CASE WHEN n3 > 0 THEN 3 WHEN n2 > 0 THEN 2 WHEN n1 > 0 THEN 1 ELSE 0 END AS seen,
           CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER w WHEN n2 > 0 THEN n2 / lag(n1) OVER w
                WHEN n1 > 0 THEN n1 / n0 ELSE 1 / (n0 + 1) END AS ratio
    FROM elsewhere WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), summed AS (
    SELECT doc_id, count(place) AS n_words,
           coalesce(sum(log10(ratio) + (least(place, 3) - seen) * log10(0.4)), 0) AS log10_score,
           [count(*) FILTER (seen = 0), count(*) FILTER (seen = 1), count(*) FILTER (seen = 2),
            count(*) FILTER (seen = 3)] AS matches
    FROM documents LEFT JOIN predicted USING (doc_id) GROUP BY doc_id
)
SELECT *, pow(10, -log10_score / nullif(n_words, 0)) AS perplexity FROM summed
