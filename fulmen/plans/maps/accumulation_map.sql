WITH counts AS (
    SELECT least(floor(latitude), 84) + 0.5 AS lat_c, least(floor(longitude), 84) + 0.5 AS lon_c, count(*) AS n
    FROM saved_flashes
    WHERE abs(latitude) <= 85 AND abs(longitude) <= 85
    GROUP BY ALL
),
grid AS (SELECT range // 170 - 84.5e0 AS lat_c, range % 170 - 84.5e0 AS lon_c FROM range(170 * 170))
SELECT lat_c, lon_c, coalesce(n, 0) AS n_obs FROM grid LEFT JOIN counts USING (lat_c, lon_c)
