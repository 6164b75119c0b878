WITH wanted AS (
    SELECT group_time AS time_ns, latitude, longitude,
           make_timestamp(group_time // 1000)::DATE AS lut_date, false AS by_calendar
    FROM raw_groups
    WHERE group_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
-- include: shifted_rows
, outcomes AS (
    SELECT (floor(degrees(acos(cos(radians(latitude)) * cos(radians(longitude)))) / 5) * 5)::INT AS ring_deg,
           CASE WHEN NOT has_pixel THEN 'no_pixel' WHEN dtime_ms IS NULL THEN 'time_lost'
                WHEN dlat IS NULL OR dlon IS NULL THEN 'position_lost' ELSE 'corrected' END AS outcome,
           2 * 6370.997 * asin(sqrt(sin(radians(dlat) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(new_lat)) * sin(radians(dlon) / 2) ** 2)) AS km,
           dtime_ms
    FROM shifted
)
SELECT ring_deg, outcome, count(*) AS n_obs,
       avg(km) FILTER (outcome = 'corrected') AS mean_km, max(km) FILTER (outcome = 'corrected') AS max_km,
       avg(dtime_ms) FILTER (outcome = 'corrected') AS mean_dtime_ms
FROM outcomes
GROUP BY ALL
