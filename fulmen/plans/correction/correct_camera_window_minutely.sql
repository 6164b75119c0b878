WITH
-- include: assembled_events
, observed AS (
    SELECT *, 60000000000 AS unit_ns
    FROM assembled
    WHERE sector = 'east'
      AND central_pixel_detector_row BETWEEN 0 AND 199 AND central_pixel_detector_column BETWEEN 0 AND 299
),
-- include: corrected_rows
SELECT name_pattern || strftime(unit_start, '%Y%m%d%H%M') || '_corrected' AS saved_name,
       file_id, time_ns, latitude, longitude, nullif(radiance, 'NaN') AS radiance,
       central_pixel_detector_row, central_pixel_detector_column
FROM corrected JOIN product_registry ON product = 'l2lef'
