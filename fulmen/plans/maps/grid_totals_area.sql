WITH grid AS (SELECT range // 67 * 0.375e0 - 5 AS south, range % 67 * 0.375e0 - 10 AS west FROM range(40 * 67)),
inside AS (SELECT * FROM saved_flashes WHERE latitude BETWEEN -5 AND 10 AND longitude BETWEEN -10 AND 15.125)
SELECT south + 0.1875 AS lat_c, west + 0.1875 AS lon_c, count(flash_id) AS n_obs
FROM grid
LEFT JOIN inside ON latitude >= south AND latitude < if(south = 9.625, 11, south + 0.375)
                AND longitude >= west AND longitude < if(west = 14.75, 16, west + 0.375)
GROUP BY ALL
