WITH
-- include: assembled_events
,
-- include: parsed_requests
,
chunks AS (
    SELECT folder, file_id, count(*) AS n, min(time_ns) AS first_ns, max(time_ns) AS last_ns, list(time_ns) AS times
    FROM (SELECT DISTINCT file_id, chunk_no, sector, event_no, time_ns FROM assembled) JOIN local_files USING (file_id)
    GROUP BY folder, file_id, chunk_no
),
reaches AS (
    SELECT request_id, in_dir, epoch_us(period_start)::HUGEINT * 1000 AS from_ns,
           (epoch_us(period_end)::HUGEINT + 1000000) * 1000 AS until_ns
    FROM requests
    WHERE product = 'l2lef' AND period_start < period_end
)
SELECT request_id, count(DISTINCT file_id) AS n_files, count(file_id) AS n_chunks, coalesce(sum(n), 0)::BIGINT AS n_events,
       coalesce(sum(len([t FOR t IN times IF t >= from_ns AND t < until_ns])), 0)::BIGINT AS n_in_reach
FROM reaches LEFT JOIN chunks ON folder = in_dir AND first_ns < until_ns AND last_ns >= from_ns
GROUP BY request_id
