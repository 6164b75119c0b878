WITH
-- include: assembled_events
, observed AS (SELECT *, 3600000000000 AS unit_ns FROM assembled),
-- include: corrected_rows
SELECT name_pattern || strftime(unit_start, '%Y%m%d%H') || '_corrected' AS saved_name,
       file_id, sector, time_ns, latitude, longitude, nullif(radiance, 'NaN') AS radiance,
       central_pixel_detector_row, central_pixel_detector_column, group_no
FROM corrected JOIN product_registry ON product = 'l2lef'
