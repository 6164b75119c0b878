WITH
-- include: matched_files
, stamped AS (
    SELECT product_name, stamps[1] AS created, regexp_extract_all(file_name, '[0-9]{14}') AS file_stamps,
           file_stamps[2][:8] = date_text AS is_true
    FROM matches
)
SELECT product_name, count(*) FILTER (is_true) AS n_true,
       CASE WHEN n_true = 0 THEN 'wrong_day' WHEN created > max(file_stamps[1]) FILTER (is_true) THEN 'outdated'
            ELSE 'sound' END AS verdict
FROM stamped
GROUP BY product_name, created
