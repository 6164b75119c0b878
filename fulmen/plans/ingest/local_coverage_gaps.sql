WITH swept AS (
    SELECT folder, product, start_time AS gap_end,
           max(end_time) OVER (PARTITION BY folder, product ORDER BY start_time
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
    FROM local_files JOIN product_registry ON contains(file_name, name_pattern)
    WHERE ends_with(file_name, '.nc') AND start_time < end_time
)
SELECT folder, product, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM swept
WHERE gap_start < gap_end
