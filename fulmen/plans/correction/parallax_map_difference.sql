WITH wanted AS (
    SELECT flash_time AS time_ns, latitude, longitude,
           make_timestamp(flash_time // 1000)::DATE AS lut_date, false AS by_calendar
    FROM raw_flashes
    WHERE flash_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
-- include: shifted_rows
, raw_cells AS (
    SELECT floor(latitude * 4)::INT AS cell_y, floor(longitude * 4)::INT AS cell_x, count(*) AS n_raw,
           count(*) FILTER (floor(new_lat * 4) = floor(latitude * 4)
                            AND floor(new_lon * 4) = floor(longitude * 4)) AS n_stayed,
           count(*) FILTER (new_lat IS NULL OR new_lon IS NULL) AS n_lost
    FROM shifted
    GROUP BY ALL
),
new_cells AS (
    SELECT floor(new_lat * 4)::INT AS cell_y, floor(new_lon * 4)::INT AS cell_x, count(*) AS n_corrected
    FROM shifted
    WHERE new_lat IS NOT NULL AND new_lon IS NOT NULL
    GROUP BY ALL
)
SELECT cell_y, cell_x, coalesce(n_raw, 0) AS n_raw, coalesce(n_corrected, 0) AS n_corrected,
       coalesce(n_stayed, 0) AS n_stayed, coalesce(n_lost, 0) AS n_lost
FROM raw_cells FULL JOIN new_cells USING (cell_y, cell_x)
