WITH
-- include: located_flashes
, edges AS (SELECT sector, unnest(vertices) AS a, unnest(vertices[2:] || vertices[:1]) AS b FROM camera_outlines),
seen AS (
    SELECT latitude, longitude, sector
    FROM (SELECT DISTINCT latitude, longitude FROM located)
    JOIN edges ON latitude BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
    GROUP BY latitude, longitude, sector
    HAVING count(*) FILTER ((a.lat > latitude) <> (b.lat > latitude)
                            AND longitude < a.lon + (latitude - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)) % 2 = 1
        OR bool_or((b.lon - a.lon) * (latitude - a.lat) = (longitude - a.lon) * (b.lat - a.lat)
                   AND longitude BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon))
),
views AS (SELECT latitude, longitude, list(sector ORDER BY sector) AS sectors FROM seen GROUP BY ALL)
SELECT coalesce(array_to_string(sectors, '+'), 'none') AS cameras, coalesce(len(sectors), 0)::INT AS n_cameras,
       count(*) AS n_obs, count(DISTINCT flash_id) AS n_flashes
FROM located LEFT JOIN views USING (latitude, longitude)
GROUP BY ALL
