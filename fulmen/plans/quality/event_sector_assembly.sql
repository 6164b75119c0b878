WITH
-- include: assembled_events
SELECT file_id, chunk_no, cycle_id, sector, event_no, time_ns, nullif(latitude, 'NaN') AS latitude,
       nullif(longitude, 'NaN') AS longitude, nullif(radiance, 'NaN') AS radiance,
       central_pixel_detector_row, central_pixel_detector_column, group_no
FROM assembled
