WITH reprocessed AS MATERIALIZED (
-- include: correct_flashes_daily
),
store AS (
    SELECT * FROM saved_flashes ANTI JOIN reprocessed ON saved_file = saved_name || '.nc'
    UNION ALL BY NAME
    SELECT * FROM reprocessed
),
-- include: box_history
