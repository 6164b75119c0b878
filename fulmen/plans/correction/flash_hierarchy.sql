WITH
-- include: assembled_events
,
flashes AS (
    SELECT *, make_timestamp(flash_time // 1000)::DATE AS lut_date FROM raw_flashes
    QUALIFY row_number() OVER (PARTITION BY flash_id ORDER BY received_at DESC, file_id DESC) = 1
),
current_groups AS (
    SELECT * FROM raw_groups QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY received_at DESC, file_id DESC) = 1
),
events AS (
    SELECT * FROM (SELECT DISTINCT * FROM assembled) LEFT JOIN local_files USING (file_id)
    QUALIFY rank() OVER (PARTITION BY cycle_id, group_no ORDER BY landed_at DESC NULLS LAST, file_id DESC) = 1
),
levels AS (
    SELECT 'flash' AS kind, flash_id, NULL::BIGINT AS group_id, flash_time AS time_ns, latitude, longitude FROM flashes
    UNION ALL SELECT 'group', flash_id, group_id, group_time, latitude, longitude FROM current_groups
    UNION ALL SELECT 'event', flash_id, group_id, time_ns, events.latitude, events.longitude
    FROM events JOIN current_groups USING (cycle_id, group_no)
),
wanted AS (
    SELECT levels.*, lut_date, false AS by_calendar FROM levels JOIN flashes USING (flash_id) WHERE lut_date IS NOT NULL
),
-- include: shifted_rows
,
timed AS MATERIALIZED (SELECT * FROM shifted WHERE new_time_ns IS NOT NULL),
members AS (
    SELECT flash_id, list(group_id ORDER BY new_time_ns, group_id) AS group_ids FROM timed WHERE kind = 'group' GROUP BY ALL
),
extents AS (
    SELECT flash_id, count(*) AS n, max(new_lat) AS north, min(new_lat) AS south, min(new_lon) AS west, max(new_lon) AS east
    FROM timed
    WHERE kind = 'event' AND group_id IN (SELECT group_id FROM timed WHERE kind = 'group')
    GROUP BY ALL
)
SELECT flash_id, new_time_ns AS time_ns, new_lat AS latitude, new_lon AS longitude, coalesce(group_ids, []) AS group_ids,
       coalesce(n, 0) AS n_events, north, south, west, east
FROM timed LEFT JOIN members USING (flash_id) LEFT JOIN extents USING (flash_id)
WHERE kind = 'flash'
