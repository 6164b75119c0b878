WITH
-- include: request_files
SELECT request_id, file_id, file_name,
       (row_number() OVER (PARTITION BY request_id ORDER BY file_name, file_id))::INT AS file_no
FROM found
