WITH
-- include: located_flashes
, counts AS (
    SELECT date_trunc('month', obs_time)::DATE AS month_start, least(floor(latitude), 89)::INT AS cell_y,
           floor(longitude)::INT AS cell_x, count(DISTINCT flash_id) AS n_flashes
    FROM located
    GROUP BY ALL
)
SELECT *, 6370.997e0 ** 2 * pi() / 180 * (sin(radians(cell_y + 1)) - sin(radians(cell_y))) AS area_km2,
       n_flashes / area_km2 / day(last_day(month_start)) AS density
FROM counts
