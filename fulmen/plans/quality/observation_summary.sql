WITH
-- include: assembled_events
, times AS (
    SELECT 'l2lef' AS product, time_ns FROM assembled
    UNION ALL SELECT 'l2lfl', flash_time FROM raw_flashes
    UNION ALL SELECT 'l2lgr', group_time FROM raw_groups
),
labelled AS (SELECT *, coalesce(strftime(make_timestamp(time_ns // 1000), '%Y-%m-%d'), 'unknown') AS label FROM times)
SELECT product, coalesce(label, 'all') AS day_label, count(*) AS n_obs,
       min(time_ns) AS first_time_ns, max(time_ns) AS last_time_ns
FROM labelled
GROUP BY GROUPING SETS ((product, label), (product))
