WITH
-- include: request_files
,
-- include: assembled_events
, checked AS (
    SELECT request_id,
           CASE WHEN name_pattern IS NULL OR kind = 'invalid' OR (save_output AND kind IN ('range', 'second'))
                  OR len(ll_box) <> 4 OR list_count(ll_box) <> 4 OR len(rc_box) <> 4 OR list_count(rc_box) <> 4
                  OR len([s FOR s IN sectors IF s IN ('west', 'north', 'east', 'south')]) <> len(sectors)
                  OR (product <> 'l2lef' AND (sectors IS NOT NULL OR rc_box IS NOT NULL)) THEN 'bad_request'
                WHEN request_id NOT IN (SELECT request_id FROM found) THEN 'no_files' ELSE 'ok' END AS status
    FROM requests LEFT JOIN product_registry USING (product)
),
observations AS (
    SELECT 'l2lef' AS product, file_id, time_ns, latitude, longitude, sector,
           central_pixel_detector_row AS pixel_row, central_pixel_detector_column AS pixel_column
    FROM assembled
    UNION ALL SELECT 'l2lfl', file_id, flash_time, latitude, longitude, NULL, NULL, NULL FROM raw_flashes
    UNION ALL SELECT 'l2lgr', file_id, group_time, latitude, longitude, NULL, NULL, NULL FROM raw_groups
),
wanted AS (
    SELECT request_id, period_start, period_end, ll_box, time_ns, latitude, longitude,
           coalesce(len([s FOR s IN sectors IF s = sector]), 1) AS listings,
           period_start::DATE AS lut_date, false AS by_calendar
    FROM found JOIN checked USING (request_id) JOIN observations USING (product, file_id)
    WHERE status = 'ok' AND (rc_box IS NULL OR (pixel_row BETWEEN rc_box[1] AND rc_box[2]
                                                AND pixel_column BETWEEN rc_box[3] AND rc_box[4]))
),
-- include: shifted_rows
, kept AS (
    SELECT request_id, sum(listings)::BIGINT AS n, min(new_time_ns) AS first_time_ns, max(new_time_ns) AS last_time_ns
    FROM shifted
    WHERE listings > 0 AND new_time_ns // 1000 >= epoch_us(period_start) AND new_time_ns // 1000 < epoch_us(period_end)
      AND (ll_box IS NULL OR (new_lat BETWEEN ll_box[2] AND nullif(ll_box[1], 'NaN')
                              AND new_lon BETWEEN ll_box[3] AND nullif(ll_box[4], 'NaN')))
    GROUP BY ALL
)
SELECT request_id, status, if(status = 'ok', coalesce(n, 0), NULL) AS n_obs, first_time_ns, last_time_ns
FROM checked LEFT JOIN kept USING (request_id)
