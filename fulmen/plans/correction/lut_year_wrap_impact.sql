WITH new_year AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, flash_time AS time_ns, latitude, longitude,
           make_timestamp(flash_time // 1000)::DATE AS lut_date
    FROM raw_flashes
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND strftime(lut_date, '%m%d') NOT BETWEEN '0115' AND '1215'
),
wanted AS (SELECT *, unnest([false, true]) AS by_calendar FROM new_year),
-- include: shifted_rows
, defined AS (SELECT * FROM shifted WHERE has_pixel AND dlat + dlon + dtime_ms IS NOT NULL),
differences AS (
    SELECT a.lut_date AS obs_date, abs(a.dtime_ms - b.dtime_ms) AS ms,
           2 * 6370.997 * asin(sqrt(sin(radians(b.new_lat - a.new_lat) / 2) ** 2 + cos(radians(a.new_lat))
               * cos(radians(b.new_lat)) * sin(radians(b.new_lon - a.new_lon) / 2) ** 2)) AS km
    FROM defined a JOIN defined b ON a.row_no = b.row_no AND NOT a.by_calendar AND b.by_calendar
)
SELECT obs_date, count(*) AS n_obs, avg(km) AS mean_km, max(km) AS max_km, max(ms) AS max_dtime_ms
FROM differences
GROUP BY ALL
