WITH lut_dates AS (SELECT unnest(['2025-01-01', '2025-03-15', '2025-03-25'])::DATE AS lut_date, false AS by_calendar),
-- include: dated_pixels
SELECT lut_date, src_id, lon, lat, dlon, dlat, dtime_ms FROM dated_pixels
