-- One row per word, as written and with A to Z lower-cased. The SQL of this folder takes doc_id to be unique.
SELECT *, translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS written
      FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents))
