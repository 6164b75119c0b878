WITH
-- include: located_flashes
, counts AS (
    SELECT floor(latitude / 5)::INT AS cell_y, floor(longitude / 5)::INT AS cell_x,
           hour(obs_time + to_seconds(floor(longitude * 240)))::INT AS solar_hour, count(DISTINCT flash_id) AS n
    FROM located
    GROUP BY ALL
),
hours AS (
    SELECT cell_y, cell_x, solar_hour, coalesce(n, 0) AS n_flashes
    FROM (SELECT *, unnest(range(24))::INT AS solar_hour FROM (SELECT DISTINCT cell_y, cell_x FROM counts))
    LEFT JOIN counts USING (cell_y, cell_x, solar_hour)
)
SELECT *, n_flashes / sum(n_flashes) OVER (PARTITION BY cell_y, cell_x) AS hour_share,
       row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY n_flashes DESC, solar_hour) = 1 AS is_peak
FROM hours
