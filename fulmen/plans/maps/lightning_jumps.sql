WITH
-- include: located_flashes
, counts AS (
    SELECT floor(latitude)::INT AS cell_y, floor(longitude)::INT AS cell_x, time_ns // 120000000000 AS slot,
           count(DISTINCT flash_id) AS n
    FROM located
    GROUP BY ALL
),
histories AS (
    SELECT busy.cell_y, busy.cell_x, busy.slot, list(coalesce(earlier.n, 0) ORDER BY back) AS ns
    FROM (SELECT *, unnest(range(7)) AS back FROM counts WHERE n >= 5) busy
    LEFT JOIN counts earlier ON earlier.cell_y = busy.cell_y AND earlier.cell_x = busy.cell_x
                            AND earlier.slot = busy.slot - back
    GROUP BY ALL
),
rises AS (SELECT *, ns[1] - ns[2] AS rise, [ns[k] - ns[k + 1] FOR k IN range(2, 7)] AS earlier FROM histories)
SELECT cell_y, cell_x, make_timestamp(slot * 120000000) AS slot_start, ns[1] AS n_flashes, rise,
       list_var_samp(earlier) AS prior_variance
FROM rises
-- Four times the variance of five whole numbers is a multiple of 0.2.
WHERE rise > 0 AND rise * rise > 4 * prior_variance + 0.1
