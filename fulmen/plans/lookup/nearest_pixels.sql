-- The nearest pixel within 50 km. Needs dated_pixels and cells(lut_date, by_calendar, iy, ix); defines nearest.
-- Space is cut into cubes of 50 km, so a cell's candidates lie in its own cube or the 26 around it.
pixel_points AS (
    SELECT *, 6370.997 * cos(radians(lat)) * cos(radians(lon)) AS x,
           6370.997 * cos(radians(lat)) * sin(radians(lon)) AS y, 6370.997 * sin(radians(lat)) AS z
    FROM dated_pixels
),
cell_points AS (
    SELECT *, radians(89.9375 - iy / 8) AS phi, radians(ix / 8 - 89.9375) AS theta,
           6370.997 * cos(phi) * cos(theta) AS x, 6370.997 * cos(phi) * sin(theta) AS y, 6370.997 * sin(phi) AS z
    FROM cells
),
cell_cubes AS MATERIALIZED (
    SELECT *, floor(x / 50) + cube % 3 - 1 AS cube_x, floor(y / 50) + cube // 3 % 3 - 1 AS cube_y,
           floor(z / 50) + cube // 9 - 1 AS cube_z
    FROM (SELECT *, unnest(range(27)) AS cube FROM cell_points)
),
nearest AS (
    SELECT c.lut_date, c.by_calendar, iy, ix, src_id, dlon, dlat, dtime_ms,
           sqrt((c.x - p.x) ** 2 + (c.y - p.y) ** 2 + (c.z - p.z) ** 2) AS distance_km
    FROM cell_cubes c
    JOIN pixel_points p ON p.lut_date = c.lut_date AND p.by_calendar = c.by_calendar
     AND floor(p.x / 50) = cube_x AND floor(p.y / 50) = cube_y AND floor(p.z / 50) = cube_z
    WHERE distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY c.lut_date, c.by_calendar, iy, ix ORDER BY distance_km, src_id) = 1
)
