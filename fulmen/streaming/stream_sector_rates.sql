WITH
-- include: timed_detector_events
, windowed AS (
    SELECT *,
           time_bucket(INTERVAL 5 MINUTES, make_timestamp(time_ns // 1000)) - to_minutes(unnest([0, 5])) AS window_start
    FROM timed
    WHERE time_ns IS NOT NULL
)
SELECT sector, window_start, count(*) AS n_events, count(*) FILTER (passed) AS n_passed,
       (n_events - n_passed) / n_events AS noise_share
FROM windowed
GROUP BY sector, window_start
