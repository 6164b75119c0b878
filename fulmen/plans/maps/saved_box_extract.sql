SELECT flash_id, saved_file, time_ns, make_timestamp(time_ns // 1000) AS obs_time, latitude, longitude,
       nullif(radiance, 'NaN') AS radiance, flash_duration, flash_footprint, number_of_groups, number_of_events
FROM saved_flashes
WHERE abs(latitude) <= 20 AND abs(longitude) <= 20
