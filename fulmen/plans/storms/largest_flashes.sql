WITH
-- include: latest_groups
, measured AS (
    SELECT flash_id, make_timestamp(min(a.group_time) // 1000)::DATE AS obs_date,
           round(2 * 6370997 * asin(sqrt(max(sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude))
               * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))))::BIGINT AS extent_m,
           count(DISTINCT a.group_id) AS n_groups, max(a.group_time) - min(a.group_time) AS duration_ns
    FROM used a JOIN used b USING (flash_id)
    GROUP BY flash_id
)
SELECT obs_date, (row_number() OVER (PARTITION BY obs_date ORDER BY extent_m DESC, flash_id))::INT AS place,
       flash_id, extent_m, n_groups, duration_ns
FROM measured
QUALIFY place <= 10
