WITH observed AS (
    SELECT *, group_time AS time_ns, 3600000000000 AS unit_ns,
           make_timestamp(group_time // 3600000000000 * 3600000000) AS raw_hour,
           rank() OVER (PARTITION BY group_id ORDER BY received_at DESC, file_id DESC) > 1 AS outdated
    FROM raw_groups
),
-- include: corrected_rows
SELECT name_pattern || strftime(unit_start, '%Y%m%d%H') || '_corrected' AS saved_name, raw_hour, resaved,
       count(*) AS n_before, count(*) FILTER (NOT outdated) AS n_after,
       min(time_ns) FILTER (NOT outdated) AS first_time_ns, max(time_ns) FILTER (NOT outdated) AS last_time_ns,
       coalesce(sum(radiance) FILTER (NOT outdated AND isfinite(radiance) AND radiance >= 0), 0) AS total_radiance
FROM corrected
JOIN (SELECT raw_hour, bool_or(outdated) AS resaved FROM observed GROUP BY raw_hour) USING (raw_hour)
JOIN product_registry ON product = 'l2lgr'
GROUP BY ALL
