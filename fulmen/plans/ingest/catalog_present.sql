WITH
-- include: matched_files
SELECT product_name, count(*) AS n_files, sum(size_kb)::BIGINT AS local_kb FROM matches GROUP BY ALL
