WITH
-- include: parsed_requests
, saves AS (
    SELECT request_id, in_dir, submitted_at,
           CASE WHEN name_pattern IS NULL THEN 'unknown_product'
                WHEN kind NOT IN ('day', 'hour', 'minute') THEN 'bad_period' ELSE 'ok' END AS status,
           if(status = 'ok', name_pattern || period_text || '_corrected', NULL) AS saved_name
    FROM requests LEFT JOIN product_registry USING (product)
    WHERE save_output
)
SELECT request_id, status, saved_name,
       if(status = 'ok',
          row_number() OVER (PARTITION BY in_dir, saved_name ORDER BY submitted_at DESC, request_id DESC) > 1,
          NULL) AS overwritten
FROM saves
