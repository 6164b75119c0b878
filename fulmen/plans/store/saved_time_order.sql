SELECT row_number() OVER (ORDER BY time_ns, saved_file, flash_id) AS seq_no, time_ns, saved_file, flash_id
FROM saved_flashes
