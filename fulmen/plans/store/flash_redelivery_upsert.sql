SELECT flash_id, file_id, flash_time, nullif(latitude, 'NaN') AS latitude, nullif(longitude, 'NaN') AS longitude,
       nullif(radiance, 'NaN') AS radiance, received_at,
       count(DISTINCT file_id) OVER (PARTITION BY flash_id) AS n_versions
FROM raw_flashes
QUALIFY row_number() OVER (PARTITION BY flash_id ORDER BY received_at DESC, file_id DESC) = 1
