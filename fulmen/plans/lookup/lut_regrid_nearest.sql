WITH lut_dates AS (SELECT DATE '2025-03-25' AS lut_date, false AS by_calendar),
cells AS (
    SELECT lut_date, by_calendar, (cell // 1440)::INT AS iy, (cell % 1440)::INT AS ix
    FROM (SELECT *, unnest(range(1440 * 1440)) AS cell FROM lut_dates)
),
-- include: dated_pixels
,
-- include: nearest_pixels
SELECT iy, ix, src_id, dlon, dlat, dtime_ms FROM nearest
