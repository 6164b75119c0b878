-- One row per event of the per-sector lists; defines sector_lists and assembled.
sector_lists AS (
    SELECT file_id, chunk_no, cycle_id, 'west' AS sector, COLUMNS('(.*)_west_sector') AS '\1' FROM raw_event_chunks
    UNION ALL SELECT file_id, chunk_no, cycle_id, 'north', COLUMNS('_north_sector') FROM raw_event_chunks
    UNION ALL SELECT file_id, chunk_no, cycle_id, 'east', COLUMNS('_east_sector') FROM raw_event_chunks
    UNION ALL SELECT file_id, chunk_no, cycle_id, 'south', COLUMNS('_south_sector') FROM raw_event_chunks
),
assembled AS (
    SELECT *, epoch_time + time_offset AS time_ns
    FROM (
        SELECT file_id, chunk_no, cycle_id, sector, unnest(range(n))::INT AS event_no,
               unnest(if(len(COLUMNS('time|itude|radiance|pixel|group')) = n,
                         COLUMNS('time|itude|radiance|pixel|group'), NULL))
        FROM (SELECT *, len(time_offset) AS n FROM sector_lists)
    )
)
