-- Valid registered names, and their matching local files; defines listed, matches and missing.
-- include: parsed_names
, listed AS (SELECT parsed.*, product FROM parsed JOIN product_registry USING (collection_code) WHERE status = 'ok'),
matches AS (
    SELECT listed.product_name, listed.stamps, date_text, file_name, local_files.size_kb, landed_at
    FROM listed
    JOIN local_files ON file_name[-12:-9] = counter AND starts_with(file_name, prefix)
     AND file_name[length(prefix) + 1:] GLOB '*' || date_text || '*' || counter || '_????.nc'
),
missing AS (SELECT * FROM listed ANTI JOIN matches USING (product_name))
