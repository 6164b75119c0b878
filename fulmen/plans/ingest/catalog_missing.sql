WITH
-- include: matched_files
SELECT product_name, product, start_time,
       row_number() OVER (PARTITION BY product ORDER BY start_time NULLS LAST, product_name) AS fetch_no
FROM missing
