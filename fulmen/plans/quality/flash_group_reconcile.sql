WITH declared AS (
    SELECT flash_id, first(number_of_groups ORDER BY received_at DESC, file_id DESC) AS n_declared
    FROM raw_flashes
    GROUP BY ALL
),
arrived AS (
    SELECT flash_id, count(DISTINCT group_id) AS n, max(group_time) - min(group_time) AS span_ns
    FROM raw_groups
    WHERE flash_id IS NOT NULL
    GROUP BY ALL
)
SELECT flash_id, n_declared, coalesce(n, 0) AS n_found, span_ns,
       CASE WHEN declared.flash_id IS NULL THEN 'no_flash' WHEN n IS NULL THEN 'no_groups'
            WHEN n_declared IS NULL THEN 'undeclared' WHEN n_declared = n THEN 'match' ELSE 'mismatch' END AS verdict
FROM declared FULL JOIN arrived USING (flash_id)
