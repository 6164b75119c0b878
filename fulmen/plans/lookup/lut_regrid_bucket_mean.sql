SELECT month_no, floor(90 - lat)::INT AS iy, floor(lon + 90)::INT AS ix, count(*) AS n_pixels,
       avg(nullif(new_lon_ice - lon, 'NaN')) AS dlon, avg(nullif(new_lat_ice - lat, 'NaN')) AS dlat,
       avg(nullif(temporal_shift, 'NaN')) AS dtime_ms
FROM lut_native
WHERE floor(90 - lat) BETWEEN 0 AND 179 AND floor(lon + 90) BETWEEN 0 AND 179
GROUP BY ALL
