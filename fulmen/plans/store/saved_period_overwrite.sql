WITH reprocessed AS MATERIALIZED (
-- include: correct_flashes_daily
),
new_rows AS (SELECT saved_name || '.nc' AS saved_file, time_ns FROM reprocessed),
store AS (
    SELECT saved_file, 'kept' AS origin, time_ns FROM saved_flashes ANTI JOIN new_rows USING (saved_file)
    UNION ALL
    SELECT saved_file, if(saved_file IN (SELECT saved_file FROM saved_flashes), 'replaced', 'added'), time_ns
    FROM new_rows
)
SELECT saved_file, origin, count(*) AS n_obs, min(time_ns) AS first_time_ns, max(time_ns) AS last_time_ns
FROM store
GROUP BY ALL
