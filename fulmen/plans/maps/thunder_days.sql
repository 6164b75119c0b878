WITH
-- include: located_flashes
, days AS (
    SELECT floor(latitude)::INT AS cell_y, floor(longitude)::INT AS cell_x, obs_time::DATE AS obs_date,
           count(DISTINCT flash_id) AS n
    FROM located
    GROUP BY ALL
),
marked AS (
    SELECT *, lag(obs_date) OVER (PARTITION BY cell_y, cell_x ORDER BY obs_date) + 1 = obs_date AS continues FROM days
),
runs AS (
    SELECT *, max(if(continues, NULL, obs_date)) OVER (PARTITION BY cell_y, cell_x ORDER BY obs_date) AS run_start
    FROM marked
)
SELECT cell_y, cell_x, count(*) AS n_days, max(obs_date - run_start + 1)::BIGINT AS longest_run,
       first(obs_date ORDER BY n DESC, obs_date) AS busiest_date, max(n) AS busiest_flashes
FROM runs
GROUP BY ALL
