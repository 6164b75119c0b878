SELECT time_bucket(INTERVAL 10 MINUTES, make_timestamp(group_time // 1000)) AS window_start,
       least(floor(latitude), 84) + 0.5 AS lat_c, least(floor(longitude), 84) + 0.5 AS lon_c, count(*) AS n_obs,
       sum(if(isfinite(radiance) AND radiance >= 0, radiance, 0)) AS total_radiance
FROM raw_groups
WHERE group_time IS NOT NULL AND abs(latitude) <= 85 AND abs(longitude) <= 85
GROUP BY ALL
