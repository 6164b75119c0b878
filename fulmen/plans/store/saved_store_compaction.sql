SELECT make_timestamp(time_ns // 1000)::DATE AS obs_date, count(DISTINCT saved_file) AS n_source_files,
       count(*) AS n_rows_in,
       count(DISTINCT (flash_id, time_ns, latitude, longitude, radiance,
                       flash_duration, flash_footprint, number_of_groups, number_of_events)) AS n_rows_out,
       count(DISTINCT flash_id) AS n_flashes
FROM saved_flashes
GROUP BY ALL
