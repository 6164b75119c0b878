WITH
-- include: timed_detector_events
, observed AS (SELECT *, 86400000000000 AS unit_ns FROM timed),
-- include: corrected_rows
SELECT event_id, lut_date AS obs_date, sector, time_ns, latitude, longitude, COLUMNS('_filter_probability'),
       [[nullif(v, 'NaN') FOR v IN line] FOR line IN pixel_radiance] AS pixel_radiance,
       [[nullif(v, 'NaN') FOR v IN line] FOR line IN pixel_background_radiance] AS pixel_background_radiance
FROM corrected
