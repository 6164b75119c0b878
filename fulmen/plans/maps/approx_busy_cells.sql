WITH counts AS (
    SELECT floor(latitude * 8)::INT AS cell_y, floor(longitude * 8)::INT AS cell_x, count(*) AS est_obs
    FROM raw_groups
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
)
SELECT *, (sum(est_obs) OVER ())::BIGINT AS n_total FROM counts QUALIFY est_obs * 500 >= n_total
