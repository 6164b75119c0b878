WITH numbered AS MATERIALIZED (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER twenty AS phrase
    FROM numbered
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER twenty = 20
),
later AS (SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS goes FROM later)
SELECT doc_id, count(word) AS n_words, count(goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (goes IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN numbered USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
