WITH
-- include: timed_detector_events
, pixels AS (
    SELECT sector, central_pixel_detector_row AS detector_row, central_pixel_detector_column AS detector_column,
           count(*) AS n_events, count(DISTINCT cycle_id) AS n_cycles, count(*) FILTER (passed) AS n_passed
    FROM timed
    GROUP BY ALL
),
busy AS (
    SELECT own.*, (sum(other.n_events) - any_value(own.n_events))::BIGINT AS n_around
    FROM pixels own
    JOIN pixels other ON other.sector = own.sector AND abs(other.detector_row - own.detector_row) <= 1
                     AND abs(other.detector_column - own.detector_column) <= 1
    WHERE own.n_events >= 5 AND own.n_cycles >= 3
    GROUP BY ALL
)
SELECT * FROM busy WHERE n_events > n_around
