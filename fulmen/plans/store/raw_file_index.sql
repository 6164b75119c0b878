WITH
-- include: parsed_requests
,
timed AS (
    SELECT 'l2lfl' AS product, file_id, flash_time AS time_ns FROM raw_flashes
    UNION ALL
    SELECT 'l2lgr', file_id, group_time FROM raw_groups
    UNION ALL
    SELECT 'l1ble', file_id, integration_start_time + (integration_frame_index::BIGINT + 1) * 1000000 FROM detector_events
),
files AS (
    SELECT product, file_id, count(*) AS n_obs, min(time_ns) AS first_time_ns, max(time_ns) AS last_time_ns, list(time_ns) AS times
    FROM timed
    GROUP BY product, file_id
),
reaches AS (
    SELECT request_id, product AS wanted, in_dir, epoch_us(period_start)::HUGEINT * 1000 AS from_ns,
           (epoch_us(period_end)::HUGEINT + 1000000) * 1000 AS until_ns
    FROM requests
    WHERE period_start < period_end
)
SELECT product, file_id, n_obs, first_time_ns, last_time_ns, count(request_id) AS n_requests,
       coalesce(sum(len([t FOR t IN times IF t >= from_ns AND t < until_ns])), 0)::BIGINT AS n_served
FROM files
LEFT JOIN local_files USING (file_id)
LEFT JOIN reaches ON wanted = product AND in_dir = folder AND first_time_ns < until_ns AND last_time_ns >= from_ns
GROUP BY product, file_id, n_obs, first_time_ns, last_time_ns
