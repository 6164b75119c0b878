-- All ordered pairs within reach, each point with itself too.
-- Needs points(node, time_ns, latitude, longitude, reach_ns, reach_km); defines neighbours.
neighbours AS MATERIALIZED (
    SELECT p.node AS a, q.node AS b
    FROM (SELECT *, time_ns // reach_ns + unnest([-1, 0, 1]) AS slot FROM points) p
    JOIN points q ON q.time_ns // q.reach_ns = p.slot
    WHERE abs(p.time_ns - q.time_ns) <= p.reach_ns
      AND sin(radians(q.latitude - p.latitude) / 2) ** 2
          + cos(radians(p.latitude)) * cos(radians(q.latitude)) * sin(radians(q.longitude - p.longitude) / 2) ** 2
          <= sin(p.reach_km / 6370.997 / 2) ** 2
)
