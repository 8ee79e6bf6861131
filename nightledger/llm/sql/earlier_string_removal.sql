-- Every string of 50 bytes is spelt out. A byte goes if one that an earlier document has covers it.
WITH encoded AS (
    SELECT doc_id, regexp_extract_all(hex(coalesce(text, '')), '..') AS bytes FROM documents
), numbered AS (
    SELECT doc_id, generate_subscripts(bytes, 1) AS place, unnest(bytes) AS byte FROM encoded
), places AS MATERIALIZED (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(byte, '') OVER ahead, NULL) AS string
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), firsts AS (
    SELECT string, min(doc_id) AS first_doc FROM places GROUP BY string
), judged AS (
    SELECT doc_id, place, byte,
           count(*) FILTER (first_doc < doc_id) OVER (
               PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
    FROM places LEFT JOIN firsts USING (string)
), runs AS (
    SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS after_removed
    FROM judged
)
SELECT doc_id,
       count(place) AS n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND NOT after_removed) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
