WITH
-- include: matched_files
,
dated AS (
    SELECT product, product_name, start_time, published_at::DATE AS listed_on, min(landed_at)::DATE AS held_on
    FROM listed LEFT JOIN matches USING (product_name)
    GROUP BY ALL
),
days AS (SELECT published_at::DATE AS as_of_date FROM remote_products UNION SELECT landed_at::DATE FROM local_files),
states AS (
    SELECT as_of_date, registered.product, product_name, start_time, listed_on, held_on,
           coalesce(held_on <= as_of_date, false) AS is_held
    FROM days CROSS JOIN product_registry AS registered
    LEFT JOIN dated ON dated.product = registered.product AND listed_on <= as_of_date
)
SELECT as_of_date, product, count(product_name) AS n_listed, count(product_name) FILTER (is_held) AS n_present,
       count(product_name) FILTER (NOT is_held) AS n_missing,
       count(product_name) FILTER (listed_on < as_of_date AND held_on = as_of_date) AS n_cleared,
       first(product_name ORDER BY start_time NULLS LAST, product_name) FILTER (NOT is_held) AS next_product
FROM states
GROUP BY ALL
