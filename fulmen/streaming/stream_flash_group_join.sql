SELECT DISTINCT group_id, g.file_id AS group_file_id, f.file_id AS flash_file_id, flash_id,
       group_time - flash_time AS offset_ns, number_of_groups
FROM raw_groups g JOIN raw_flashes f USING (flash_id)
WHERE g.received_at BETWEEN f.received_at - INTERVAL 1 HOUR AND f.received_at + INTERVAL 1 HOUR
