WITH zoomed AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS zoom, unnest([2, 1, 0.5, 0.25, 0.125])::DOUBLE AS side
    FROM saved_flashes
    WHERE abs(latitude) <= 85 AND abs(longitude) <= 85
)
SELECT zoom, least(floor((latitude + 85) / side), 170 / side - 1)::INT AS iy,
       least(floor((longitude + 85) / side), 170 / side - 1)::INT AS ix, count(*) AS n_obs,
       sum(if(isfinite(radiance) AND radiance >= 0, radiance, 0)) AS total_radiance
FROM zoomed
GROUP BY ALL
