WITH
-- include: timed_detector_events
, used AS MATERIALIZED (SELECT * FROM timed WHERE passed AND abs(latitude) <= 90 AND abs(longitude) <= 180)
SELECT a.event_id AS event_a, b.event_id AS event_b, a.sector AS sector_a, b.sector AS sector_b,
       b.time_ns - a.time_ns AS dt_ns,
       2 * 6370.997 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude))
           * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS distance_km
FROM used a JOIN used b ON b.time_ns BETWEEN a.time_ns - 2000000 AND a.time_ns + 2000000
WHERE a.sector < b.sector AND distance_km <= 10
