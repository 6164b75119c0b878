WITH observed AS (
    SELECT *, flash_time AS time_ns, 86400000000000 AS unit_ns,
           latitude + 'NaN'::DOUBLE AS undefined_lat, longitude + 'NaN'::DOUBLE AS undefined_lon
    FROM raw_flashes
),
-- include: corrected_rows
, new_rows AS MATERIALIZED (
    SELECT name_pattern || strftime(unit_start, '%Y%m%d') || '_corrected.nc' AS saved_file, flash_id, time_ns,
           coalesce(latitude, undefined_lat) AS latitude, coalesce(longitude, undefined_lon) AS longitude,
           radiance, flash_duration, flash_footprint, number_of_groups, number_of_events
    FROM corrected JOIN product_registry ON product = 'l2lfl'
),
versions AS (
    SELECT *, false AS is_new FROM saved_flashes SEMI JOIN new_rows USING (saved_file)
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM new_rows
),
distinct_rows AS (
    SELECT saved_file, flash_id, time_ns, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
    FROM versions
    GROUP BY saved_file, flash_id, time_ns, latitude, longitude, radiance, flash_duration, flash_footprint,
             number_of_groups, number_of_events
),
flashes AS (
    SELECT saved_file, sum(n_old) AS old_rows, sum(n_new) AS new_rows, bool_and(n_old = n_new) AS same,
           min(time_ns) FILTER (n_new > 0) - min(time_ns) FILTER (n_old > 0) AS moved_ns
    FROM distinct_rows
    GROUP BY saved_file, flash_id
)
SELECT saved_file, sum(old_rows)::BIGINT AS n_before, sum(new_rows)::BIGINT AS n_after,
       count(*) FILTER (old_rows = 0) AS n_added, count(*) FILTER (new_rows = 0) AS n_removed,
       count(*) FILTER (old_rows > 0 AND new_rows > 0 AND NOT same) AS n_revised, count(*) FILTER (same) AS n_unchanged,
       max(abs(moved_ns)) AS max_moved_ns
FROM flashes
GROUP BY saved_file
