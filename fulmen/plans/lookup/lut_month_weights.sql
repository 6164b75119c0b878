WITH lut_dates AS (
    SELECT DISTINCT make_timestamp(time_ns // 1000)::DATE AS lut_date, false AS by_calendar
    FROM (SELECT time_ns FROM saved_flashes UNION ALL SELECT flash_time FROM raw_flashes)
    WHERE time_ns IS NOT NULL
),
-- include: dated_pixels
SELECT lut_date AS obs_date, d::INT AS day_of_year, month_a, month_b,
       strftime(make_date(2000, month_a, 1), '%b') AS name_a, strftime(make_date(2000, month_b, 1), '%b') AS name_b,
       (d - d_a) / span AS weight
FROM blends
