WITH RECURSIVE
-- include: timed_detector_events
, nodes AS MATERIALIZED (SELECT *, event_id AS node FROM timed WHERE passed AND time_ns IS NOT NULL),
edges AS MATERIALIZED (
    SELECT p.node AS a, q.node AS b
    FROM nodes p JOIN nodes q USING (cycle_id, sector, time_ns)
    WHERE abs(p.central_pixel_detector_row - q.central_pixel_detector_row) <= 1
      AND abs(p.central_pixel_detector_column - q.central_pixel_detector_column) <= 1
),
-- include: lowest_labels
SELECT node AS event_id, label AS group_label, count(*) OVER (PARTITION BY label) AS group_size FROM labels
