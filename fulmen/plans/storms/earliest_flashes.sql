-- One located row per saved flash; defines earliest.
earliest AS MATERIALIZED (
    SELECT * FROM saved_flashes
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY flash_id ORDER BY time_ns, latitude, longitude) = 1
)
