WITH observed AS (SELECT *, group_time AS time_ns, 3600000000000 AS unit_ns FROM raw_groups),
-- include: corrected_rows
SELECT name_pattern || strftime(unit_start, '%Y%m%d%H') || '_corrected' AS saved_name,
       group_id, flash_id, file_id, time_ns, latitude, longitude, nullif(radiance, 'NaN') AS radiance
FROM corrected JOIN product_registry ON product = 'l2lgr'
