WITH observed AS (SELECT *, flash_time AS time_ns, 86400000000000 AS unit_ns FROM raw_flashes),
-- include: corrected_rows
SELECT name_pattern || strftime(unit_start, '%Y%m%d') || '_corrected' AS saved_name,
       flash_id, file_id, time_ns, latitude, longitude, nullif(radiance, 'NaN') AS radiance
FROM corrected JOIN product_registry ON product = 'l2lfl'
