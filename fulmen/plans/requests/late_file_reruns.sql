WITH
-- include: request_files
, period_files AS (
    SELECT in_dir, product, period_text, file_id, landed_at, max(submitted_at) AS last_run
    FROM found
    WHERE save_output AND kind IN ('day', 'hour', 'minute')
    GROUP BY ALL
)
SELECT in_dir, product, period_text, last_run, count(*) AS n_files,
       count(*) FILTER (landed_at > last_run) AS n_late, max(landed_at) AS last_landed
FROM period_files
GROUP BY ALL
HAVING n_late > 0
