WITH
-- include: located_flashes
, counts AS (
    SELECT floor(latitude * 4)::INT AS cell_y, floor(longitude * 4)::INT AS cell_x,
           count(DISTINCT flash_id) AS n_flashes, count(DISTINCT obs_time::DATE) AS n_days
    FROM located
    GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (ORDER BY n_flashes DESC, cell_y, cell_x) AS turn FROM counts)
SELECT (row_number() OVER (ORDER BY turn))::INT AS place, cell_y, cell_x, n_flashes, n_days
FROM ranked own
WHERE NOT EXISTS (
    SELECT 1 FROM ranked other
    WHERE other.turn < own.turn AND other.cell_y BETWEEN own.cell_y - 4 AND own.cell_y + 4
      AND other.cell_x BETWEEN own.cell_x - 4 AND own.cell_x + 4
)
QUALIFY place <= 100
