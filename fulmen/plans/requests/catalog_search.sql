WITH
-- include: parsed_requests
SELECT request_id, count(product_name) AS n_products, coalesce(sum(size_kb), 0)::BIGINT AS total_kb,
       first(product_name ORDER BY start_time, product_name) AS first_product
FROM requests
JOIN product_registry USING (product)
LEFT JOIN (SELECT DISTINCT * FROM remote_products) listings
  ON listings.collection_code = product_registry.collection_code AND start_time < period_end AND end_time > period_start
WHERE period_start < period_end
GROUP BY ALL
