-- The saved flashes that have a position on the globe; defines located.
located AS MATERIALIZED (
    SELECT *, make_timestamp(time_ns // 1000) AS obs_time
    FROM saved_flashes
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
