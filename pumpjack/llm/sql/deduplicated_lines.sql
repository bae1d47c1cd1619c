-- uses: document_lines
-- Pairs every two equal lines, so it suits samples only. Pairs that follow one another form a repeat.
WITH pairs AS (
    SELECT own.doc_id, own.place, length(line) + 1 AS size, other.doc_id AS other_id, other.place - own.place AS shift,
           regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word
    FROM document_lines own JOIN document_lines other USING (line)
    WHERE own.doc_id <> other.doc_id OR own.place <> other.place
), repeats AS (
    SELECT doc_id, min(place) AS first_line, count(*) AS n_lines,
           (bool_or(has_word) OR sum(size) >= 50)
               AND (other_id < doc_id OR other_id = doc_id AND shift < 0) AS is_later_copy
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id, other_id, shift ORDER BY place) AS run FROM pairs)
    GROUP BY doc_id, other_id, shift, run
), deleted AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, first_line + n_lines)) AS place FROM repeats WHERE is_later_copy
), runs AS (
    SELECT doc_id, {'start': min(place)::INTEGER, 'end': max(place + 1)::INTEGER} AS span
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM deleted)
    GROUP BY doc_id, run
), remaining AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM document_lines ANTI JOIN deleted USING (doc_id, place) GROUP BY doc_id
), cleaned AS (
    SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text, lang, source
    FROM documents LEFT JOIN remaining USING (doc_id)
)
SELECT *, length(text) AS n_chars,
       coalesce((SELECT list_sort(list(span)) FROM runs WHERE doc_id = cleaned.doc_id), []) AS removed_runs,
       (SELECT count(*) FROM deleted WHERE doc_id = cleaned.doc_id) AS n_removed_lines,
       coalesce((SELECT max(n_lines) FROM repeats WHERE doc_id = cleaned.doc_id), 0) AS longest_repeat
FROM cleaned
