-- uses: document_words, document_lines
-- The counts and the base verdict of each document. The calibrated cutoffs are not stated here.
WITH triples AS (
    SELECT *, written || ' ' || lead(written) OVER w || ' ' || lead(written, 2) OVER w AS triple
    FROM document_words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS is_repeat
    FROM (SELECT *, count(triple) OVER (PARTITION BY doc_id, triple) > 1 AS recurs FROM triples)
), by_word AS (
    SELECT doc_id, count(written) AS n_words, coalesce(sum(length(written)), 0)::BIGINT AS word_chars,
           count(*) FILTER (is_repeat) AS n_repeat_words
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated
    FROM document_lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated, 0) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM documents JOIN by_word USING (doc_id) LEFT JOIN by_line USING (doc_id)
