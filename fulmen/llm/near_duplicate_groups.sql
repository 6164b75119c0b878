WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(words[start + 1:start + 5], ' ') AS shingle
    FROM (SELECT *, unnest(range(greatest(len(words) - 4, 1))) AS start FROM worded WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlapping AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b
    FROM overlapping JOIN sizes AS size_a ON size_a.doc_id = a JOIN sizes AS size_b ON size_b.doc_id = b
    WHERE 100 * common >= 75 * (size_a.n_shingles + size_b.n_shingles - common)
),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
