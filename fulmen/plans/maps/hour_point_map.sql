SELECT flash_id, time_ns, latitude, longitude, hour(make_timestamp(time_ns // 1000))::INT AS hour_of_day
FROM saved_flashes
WHERE abs(latitude) <= 85 AND abs(longitude) <= 85
