SELECT flash_id, file_id, count(*) AS n_copies,
       CASE WHEN flash_time IS NULL THEN 'no_time'
            WHEN nullif(latitude, 'NaN') IS NULL OR nullif(longitude, 'NaN') IS NULL THEN 'no_position'
            WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'off_globe'
            WHEN start_time IS NULL OR end_time IS NULL THEN 'unknown_file'
            WHEN flash_time < epoch_ns(start_time) OR flash_time >= epoch_ns(end_time) THEN 'outside_file'
            WHEN nullif(radiance, 'NaN') IS NULL OR radiance < 0 THEN 'bad_radiance' ELSE 'ok' END AS verdict
FROM raw_flashes LEFT JOIN local_files USING (file_id)
GROUP BY ALL
