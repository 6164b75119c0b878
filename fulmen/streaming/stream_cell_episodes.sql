WITH sightings AS (
    SELECT flash_id, floor(latitude)::INT AS cell_y, floor(longitude)::INT AS cell_x,
           make_timestamp(flash_time // 1000) AS seen_at
    FROM raw_flashes
    WHERE flash_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
marked AS (
    SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY cell_y, cell_x ORDER BY seen_at) + INTERVAL 30 MINUTES AS opens
    FROM sightings
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cell_y, cell_x ORDER BY seen_at) AS episode FROM marked
)
SELECT cell_y, cell_x, min(seen_at) AS first_time, max(seen_at) AS last_time, count(DISTINCT flash_id) AS n_flashes
FROM numbered
GROUP BY cell_y, cell_x, episode
