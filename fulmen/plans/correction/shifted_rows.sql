-- Shifts and corrected values, null where undefined.
-- Needs wanted(lut_date, by_calendar, time_ns, latitude, longitude, ...); defines shifted.
placed AS MATERIALIZED (
    SELECT *, NOT isnan(latitude) AND NOT isnan(longitude) AS located,
           if(located, least(greatest(ceil((90 - latitude) * 8 - 0.5), 0), 1439), NULL)::INT AS iy,
           if(located, least(greatest(floor((longitude + 90) * 8 + 0.5), 0), 1439), NULL)::INT AS ix
    FROM wanted
),
lut_dates AS (SELECT DISTINCT lut_date, by_calendar FROM placed),
cells AS (SELECT DISTINCT lut_date, by_calendar, iy, ix FROM placed WHERE located),
-- include: dated_pixels
,
-- include: nearest_pixels
,
shifts AS (
    SELECT placed.*, src_id IS NOT NULL AS has_pixel, if(has_pixel, nearest.dlat, 0) AS dlat,
           if(has_pixel, nearest.dlon, 0) AS dlon, if(has_pixel, nearest.dtime_ms, 0) AS dtime_ms
    FROM placed LEFT JOIN nearest USING (lut_date, by_calendar, iy, ix)
),
shifted AS (
    SELECT *, time_ns - trunc(dtime_ms * 1e6)::BIGINT AS new_time_ns,
           nullif(latitude + dlat, 'NaN') AS new_lat, nullif(longitude + dlon, 'NaN') AS new_lon
    FROM shifts
)
