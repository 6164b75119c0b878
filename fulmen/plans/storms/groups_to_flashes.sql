WITH RECURSIVE
-- include: latest_groups
, points AS (SELECT *, group_id AS node, group_time AS time_ns, 330000000 AS reach_ns, 16.5 AS reach_km FROM used),
-- include: neighbour_pairs
, nodes AS (FROM points), edges AS (FROM neighbours),
-- include: lowest_labels
SELECT group_id, label AS cluster_label, count(*) OVER (PARTITION BY label) AS cluster_size,
       count(DISTINCT flash_id) OVER (PARTITION BY label) AS n_delivered
FROM labels JOIN points USING (node)
