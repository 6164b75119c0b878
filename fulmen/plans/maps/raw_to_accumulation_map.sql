WITH
-- include: assembled_events
, observed AS (
    SELECT 'event' AS kind, time_ns, latitude, longitude, 3600000000000 AS unit_ns FROM assembled
    UNION ALL SELECT 'group', group_time, latitude, longitude, 3600000000000 FROM raw_groups
    UNION ALL SELECT 'flash', flash_time, latitude, longitude, 86400000000000 FROM raw_flashes
),
-- include: corrected_rows
SELECT least(floor(latitude), 84) + 0.5 AS lat_c, least(floor(longitude), 84) + 0.5 AS lon_c,
       count(*) FILTER (kind = 'flash') AS n_flashes, count(*) FILTER (kind = 'group') AS n_groups,
       count(*) FILTER (kind = 'event') AS n_events
FROM corrected
WHERE abs(latitude) <= 85 AND abs(longitude) <= 85
GROUP BY ALL
