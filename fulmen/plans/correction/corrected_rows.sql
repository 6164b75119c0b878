-- Each row is tried for its own day, hour or minute and for the one before, and stays where it then belongs.
-- Needs observed(unit_ns, time_ns, latitude, longitude, ...); defines corrected.
wanted AS (
    SELECT *, make_timestamp(unit_no * unit_ns // 1000)::DATE AS lut_date, false AS by_calendar
    FROM (SELECT *, time_ns // unit_ns - unnest([0, 1]) AS unit_no FROM observed WHERE time_ns IS NOT NULL)
),
-- include: shifted_rows
,
corrected AS (
    SELECT * REPLACE (new_time_ns AS time_ns, new_lat AS latitude, new_lon AS longitude),
           make_timestamp(unit_no * unit_ns // 1000) AS unit_start
    FROM shifted
    WHERE new_time_ns // unit_ns = unit_no
)
