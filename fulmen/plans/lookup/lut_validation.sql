WITH pixels AS (
    SELECT p.*, NOT isnan(p.lon) AND NOT isnan(p.lat) AS earth, january.src_id IS NULL AS moved
    FROM lut_native p
    LEFT JOIN (SELECT * FROM lut_native WHERE month_no = 1) january USING (src_id, lon, lat)
)
SELECT month_no, count(src_id) AS n_pixels, count(*) FILTER (NOT earth) AS n_space,
       count(*) FILTER (earth AND (isnan(new_lon_ice) OR isnan(new_lat_ice))) AS n_no_position,
       count(*) FILTER (earth AND isnan(temporal_shift)) AS n_no_time,
       count(*) FILTER (earth AND moved) AS n_moved,
       max(greatest(abs(nullif(new_lon_ice - lon, 'NaN')), abs(nullif(new_lat_ice - lat, 'NaN'))))
           FILTER (earth) AS max_shift_deg,
       min(nullif(temporal_shift, 'NaN')) FILTER (earth) AS min_dtime_ms,
       max(nullif(temporal_shift, 'NaN')) FILTER (earth) AS max_dtime_ms
FROM (SELECT range::INT AS month_no FROM range(1, 13)) LEFT JOIN pixels USING (month_no)
GROUP BY month_no
