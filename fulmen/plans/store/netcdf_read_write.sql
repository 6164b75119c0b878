-- Writing and reading back changes nothing.
SELECT * REPLACE (nullif(latitude, 'NaN') AS latitude, nullif(longitude, 'NaN') AS longitude,
                  nullif(radiance, 'NaN') AS radiance)
FROM saved_flashes
