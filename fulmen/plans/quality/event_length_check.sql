WITH wide AS (SELECT DISTINCT file_id, chunk_no, coalesce(len(COLUMNS('_sector$')), 0) FROM raw_event_chunks),
lengths AS (
    SELECT file_id, chunk_no, n, regexp_extract(list_name, '(.*)_([a-z]+)_sector', 1) AS variable_name,
           regexp_extract(list_name, '(.*)_([a-z]+)_sector', 2) AS sector
    FROM (UNPIVOT wide ON COLUMNS('_sector$') INTO NAME list_name VALUE n)
)
SELECT file_id, sector, lengths.variable_name, count(*) FILTER (lengths.n <> offsets.n) AS n_bad_chunks,
       sum(offsets.n)::BIGINT AS n_events, sum(lengths.n)::BIGINT AS n_values
FROM lengths JOIN (SELECT * FROM lengths WHERE variable_name = 'time_offset') offsets USING (file_id, chunk_no, sector)
GROUP BY ALL
HAVING n_bad_chunks > 0
