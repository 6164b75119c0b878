WITH RECURSIVE
-- include: earliest_flashes
, nodes AS MATERIALIZED (
    SELECT time_ns // 600000000000 AS slot, floor(latitude * 4) AS y, floor(longitude * 4) AS x,
           min(flash_id) AS node, count(*) AS n
    FROM earliest
    GROUP BY ALL
),
edges AS MATERIALIZED (
    SELECT p.node AS a, q.node AS b
    FROM nodes p JOIN nodes q ON p.slot = q.slot AND abs(p.y - q.y) <= 1 AND abs(p.x - q.x) <= 1
),
-- include: lowest_labels
, cells AS MATERIALIZED (SELECT *, label AS area FROM nodes JOIN labels USING (node)),
links AS MATERIALIZED (
    SELECT DISTINCT p.area AS parent, q.area AS child
    FROM cells p JOIN cells q ON q.slot = p.slot + 1 AND q.y = p.y AND q.x = p.x
),
tracks AS (
    WITH RECURSIVE nodes AS (SELECT DISTINCT area AS node FROM cells),
    edges AS (SELECT unnest([parent, child]) AS a, unnest([child, parent]) AS b FROM links),
-- include: lowest_labels
    SELECT node AS area, label AS track_label FROM labels
)
SELECT area AS area_label, track_label, make_timestamp(slot * 600000000) AS slot_start,
       count(*) AS n_cells, sum(n)::BIGINT AS n_flashes,
       (SELECT count(*) FROM links WHERE child = area) AS n_parents,
       (SELECT count(*) FROM links WHERE parent = area) AS n_children
FROM cells JOIN tracks USING (area)
GROUP BY area, track_label, slot
