WITH
-- include: assembled_events
, declared AS (SELECT cycle_id, group_no, max(number_of_events) AS n_declared FROM raw_groups GROUP BY ALL),
arrived AS (
    SELECT cycle_id, group_no,
           count(DISTINCT sector || ' ' || central_pixel_detector_row || ' ' || central_pixel_detector_column) AS n
    FROM assembled
    WHERE group_no IS NOT NULL
    GROUP BY ALL
)
SELECT cycle_id, group_no, n_declared, coalesce(n, 0) AS n_found,
       CASE WHEN declared.cycle_id IS NULL THEN 'no_group' WHEN n_found = 0 THEN 'no_events'
            WHEN n_declared IS NULL THEN 'undeclared' WHEN n_declared = n THEN 'match' ELSE 'mismatch' END AS verdict
FROM declared FULL JOIN arrived USING (cycle_id, group_no)
