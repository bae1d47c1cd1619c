-- One row per line, numbered from 0.
SELECT doc_id, generate_subscripts(lines, 1) - 1 AS place, unnest(lines) AS line
FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
