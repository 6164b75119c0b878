-- Each request's local files; defines requests and found.
-- include: parsed_requests
, found AS (
    SELECT requests.*, file_id, file_name, landed_at
    FROM requests
    JOIN product_registry USING (product)
    JOIN local_files ON folder = in_dir AND contains(file_name, name_pattern)
     AND start_time <= period_end AND end_time >= period_start
)
