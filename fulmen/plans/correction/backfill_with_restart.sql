WITH observed AS (
    SELECT 'l2lfl' AS product, flash_time AS time_ns, latitude, longitude, 86400000000000 AS unit_ns FROM raw_flashes
    UNION ALL SELECT 'l2lgr', group_time, latitude, longitude, 86400000000000 FROM raw_groups
),
-- include: corrected_rows
SELECT product, lut_date AS obs_date, count(*) AS n_obs,
       count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS n_unlocated,
       min(time_ns) AS first_time_ns, max(time_ns) AS last_time_ns
FROM corrected
GROUP BY ALL
