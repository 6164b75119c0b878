WITH
-- include: matched_files
SELECT prefix, date_text, counter, last(product_name ORDER BY published_at, product_name) AS product_name,
       count(*) AS n_issues, min(published_at) AS first_published
FROM missing
GROUP BY prefix, date_text, counter
