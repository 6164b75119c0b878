-- Each distinct catalogue name with its fields; defines parsed.
parsed AS (
    SELECT DISTINCT *, split_part(product_name, '/', -1) AS base_name,
           regexp_extract_all(base_name, '[0-9]{14}') AS stamps,
           CASE WHEN len(stamps) < 2 THEN 'few_stamps'
                WHEN NOT regexp_matches(base_name, '_[0-9]{4}_0000$') THEN 'no_counter'
                WHEN NOT contains(base_name, '--') THEN 'no_prefix' ELSE 'ok' END AS status,
           if(status = 'ok', base_name[:strpos(base_name, '--') + 1], NULL) AS prefix,
           if(status = 'ok', stamps[2][:8], NULL) AS date_text,
           if(status = 'ok', base_name[-9:-6], NULL) AS counter
    FROM remote_products
)
