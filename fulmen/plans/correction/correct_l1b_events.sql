WITH
-- include: timed_detector_events
, observed AS (SELECT *, 86400000000000 AS unit_ns FROM timed WHERE passed),
-- include: corrected_rows
SELECT event_id, lut_date AS obs_date, sector, time_ns, latitude, longitude,
       nullif(pixel_radiance[2][2], 'NaN') AS pixel_radiance,
       nullif(pixel_background_radiance[2][2], 'NaN') AS pixel_background_radiance
FROM corrected
