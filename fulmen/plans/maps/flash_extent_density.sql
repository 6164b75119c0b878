WITH observed AS (SELECT *, group_time AS time_ns, 3600000000000 AS unit_ns FROM raw_groups),
-- include: corrected_rows
SELECT unit_start AS hour_start, floor(latitude * 8)::INT AS cell_y, floor(longitude * 8)::INT AS cell_x,
       count(DISTINCT flash_id) AS n_flashes, count(DISTINCT group_id) AS n_groups
FROM corrected
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
