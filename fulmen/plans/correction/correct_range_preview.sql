WITH wanted AS (SELECT *, group_time AS time_ns, DATE '2023-12-31' AS lut_date, false AS by_calendar FROM raw_groups),
-- include: shifted_rows
SELECT group_id, file_id, new_time_ns AS time_ns, new_lat AS latitude, new_lon AS longitude
FROM shifted
WHERE new_time_ns >= epoch_ns(TIMESTAMP '2023-12-31 12:55:00')
  AND new_time_ns < epoch_ns(TIMESTAMP '2024-01-01 12:05:00')
