WITH reprocessed AS MATERIALIZED (
-- include: correct_flashes_daily
),
new_rows AS (SELECT saved_name || '.nc' AS saved_file, time_ns, latitude, longitude FROM reprocessed),
all_rows AS (
    SELECT saved_file, time_ns, latitude, longitude,
           if(saved_file IN (SELECT saved_file FROM new_rows), 'removed', 'kept') AS fate
    FROM saved_flashes
    UNION ALL
    SELECT *, 'added' FROM new_rows
)
SELECT least(floor(latitude), 84) + 0.5 AS lat_c, least(floor(longitude), 84) + 0.5 AS lon_c,
       count(*) FILTER (fate <> 'added') AS n_before, count(*) FILTER (fate = 'removed') AS n_removed,
       count(*) FILTER (fate = 'added') AS n_added, count(*) FILTER (fate <> 'removed') AS n_obs,
       count(DISTINCT saved_file) FILTER (fate <> 'removed') AS n_files, max(time_ns) FILTER (fate <> 'removed') AS last_time_ns
FROM all_rows
WHERE abs(latitude) <= 85 AND abs(longitude) <= 85
GROUP BY ALL
