boxes(box_no, north, south, west, east) AS (
    VALUES (1, 20, -20, -20, 20), (2, 10, -5, -10, 15), (3, 47, 36, 6, 19), (4, -2, -2.5, 14.5, 15), (5, 90, 40, -180, 180)
)
SELECT box_no, make_timestamp(time_ns // 1000)::DATE AS obs_date, count(*) AS n_obs, count(DISTINCT flash_id) AS n_flashes,
       min(time_ns) AS first_time_ns, max(time_ns) AS last_time_ns,
       coalesce(sum(radiance) FILTER (isfinite(radiance) AND radiance >= 0), 0) AS total_radiance
FROM store JOIN boxes ON latitude BETWEEN south AND north AND longitude BETWEEN west AND east
GROUP BY ALL
