WITH nets AS (
    SELECT event_id, nullif(pixel_radiance[2][2], 'NaN') AS radiance,
           nullif(pixel_background_radiance[2][2], 'NaN') AS background, radiance - background AS net_radiance,
           [nullif(pixel_radiance[k // 3 + 1][k % 3 + 1] - pixel_background_radiance[k // 3 + 1][k % 3 + 1], 'NaN')
            FOR k IN [0, 1, 2, 3, 5, 6, 7, 8]] AS around
    FROM detector_events
)
SELECT event_id, radiance, background, net_radiance, list_avg(around) AS neighbour_net,
       net_radiance > list_max(around) AS is_peak
FROM nets
