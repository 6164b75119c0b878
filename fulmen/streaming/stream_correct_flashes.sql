WITH wanted AS (
    SELECT DISTINCT flash_id, file_id, flash_time AS time_ns, latitude, longitude,
           make_timestamp(flash_time // 1000)::DATE AS lut_date, false AS by_calendar
    FROM raw_flashes
    WHERE flash_time IS NOT NULL
),
-- include: shifted_rows
SELECT flash_id, file_id, make_timestamp(new_time_ns // 1000)::DATE AS obs_date,
       new_time_ns AS time_ns, new_lat AS latitude, new_lon AS longitude
FROM shifted
WHERE new_time_ns IS NOT NULL
