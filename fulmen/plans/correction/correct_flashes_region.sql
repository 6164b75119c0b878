WITH observed AS (SELECT *, flash_time AS time_ns, 86400000000000 AS unit_ns FROM raw_flashes),
-- include: corrected_rows
SELECT lut_date AS obs_date, flash_id, file_id, time_ns, latitude, longitude, nullif(radiance, 'NaN') AS radiance
FROM corrected
WHERE latitude BETWEEN -5 AND 10 AND longitude BETWEEN -10 AND 15
