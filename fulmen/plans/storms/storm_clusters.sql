WITH RECURSIVE
-- include: earliest_flashes
, points AS (SELECT *, flash_id AS node, 600000000000 AS reach_ns, 15 AS reach_km FROM earliest),
-- include: neighbour_pairs
, nodes AS MATERIALIZED (SELECT a AS node FROM neighbours GROUP BY a HAVING count(*) >= 5),
edges AS MATERIALIZED (SELECT * FROM neighbours WHERE a IN (FROM nodes) AND b IN (FROM nodes)),
-- include: lowest_labels
SELECT a AS flash_id, CASE WHEN count(*) >= 5 THEN 'core' WHEN count(label) > 0 THEN 'border' ELSE 'noise' END AS kind,
       min(label) AS storm_label
FROM neighbours LEFT JOIN labels ON node = b
GROUP BY a
