-- The latest delivery of each group, if it has a time and a position; defines used.
used AS MATERIALIZED (
    SELECT * FROM raw_groups
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY received_at DESC, file_id DESC) = 1
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND group_time IS NOT NULL
)
