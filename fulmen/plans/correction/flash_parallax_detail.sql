WITH wanted AS (
    SELECT DISTINCT flash_id, file_id, flash_time AS time_ns, latitude, longitude,
           make_timestamp(flash_time // 1000)::DATE AS lut_date, false AS by_calendar
    FROM raw_flashes
    WHERE flash_time IS NOT NULL
),
-- include: shifted_rows
SELECT flash_id, file_id, nullif(latitude, 'NaN') AS latitude, nullif(longitude, 'NaN') AS longitude,
       iy, ix, dlat, dlon, dtime_ms, new_lat, new_lon, new_time_ns
FROM shifted
