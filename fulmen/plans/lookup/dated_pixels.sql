-- The look-up pixels on each date. Needs lut_dates(lut_date, by_calendar); defines blends and dated_pixels.
mid_months AS (
    SELECT *,
           CAST(make_date(year(lut_date), month(lut_date), 15) - to_months((day(lut_date) < 15)::INT) AS DATE) AS mid_a,
           CAST(make_date(year(lut_date), month(lut_date), 15) + to_months((day(lut_date) > 15)::INT) AS DATE) AS mid_b
    FROM lut_dates
),
blends AS (
    SELECT lut_date, by_calendar, month(mid_a)::INT AS month_a, month(mid_b)::INT AS month_b,
           if(by_calendar, lut_date - mid_a, dayofyear(lut_date)) AS d,
           if(by_calendar, 0, dayofyear(make_date(year(lut_date), month(mid_a), 15))) AS d_a,
           if(by_calendar, mid_b - mid_a, dayofyear(make_date(year(lut_date), month(mid_b), 15))) AS d_b,
           if(d_a = d_b, 1, d_b - d_a) AS span
    FROM mid_months
),
blended AS (
    SELECT lut_date, by_calendar, a.src_id,
           (b.lon - a.lon) / span * (d - d_a) + a.lon AS lon,
           (b.lat - a.lat) / span * (d - d_a) + a.lat AS lat,
           (b.new_lon_ice - a.new_lon_ice) / span * (d - d_a) + a.new_lon_ice AS new_lon_ice,
           (b.new_lat_ice - a.new_lat_ice) / span * (d - d_a) + a.new_lat_ice AS new_lat_ice,
           (b.temporal_shift - a.temporal_shift) / span * (d - d_a) + a.temporal_shift AS temporal_shift
    FROM blends
    JOIN lut_native a ON a.month_no = month_a
    JOIN lut_native b ON b.month_no = month_b AND b.src_id = a.src_id
),
dated_pixels AS MATERIALIZED (
    SELECT lut_date, by_calendar, src_id, lon, lat,
           nullif(new_lon_ice - lon, 'NaN') AS dlon,
           nullif(new_lat_ice - lat, 'NaN') AS dlat,
           nullif(temporal_shift, 'NaN') AS dtime_ms
    FROM blended
    WHERE NOT isnan(lon) AND NOT isnan(lat)
)
