-- Every pair of documents with a common shingle is compared, and links are followed to their end.
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1
), sets AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), members AS MATERIALIZED (
    SELECT doc_id, size, shingle FROM shingles JOIN sets USING (doc_id)
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS reachable FROM sets
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reachable
)
SELECT doc_id,
       any_value(size) AS n_shingles,
       min(reachable) AS component_id,
       doc_id = min(reachable) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
