-- Each request with its period; defines requests.
stamped AS (
    SELECT *, string_split(period_text, '..') AS parts,
           [if(regexp_full_match(part, '[0-9]{8}([0-9]{2}){0,3}') AND part[:4] <> '0000',
               try_strptime(rpad(part, 14, '0'), '%Y%m%d%H%M%S'), NULL) FOR part IN parts] AS times,
           CASE WHEN len(parts) = 2 AND times[1] IS NOT NULL AND times[2] IS NOT NULL THEN 'range'
                WHEN len(parts) = 1 AND times[1] IS NOT NULL
                    THEN ['day', 'hour', 'minute', 'second'][length(period_text) // 2 - 3]
                ELSE 'invalid' END AS kind
    FROM run_requests
),
requests AS (
    SELECT *, if(kind = 'invalid', NULL, times[1]) AS period_start,
           CASE kind WHEN 'invalid' THEN NULL WHEN 'range' THEN times[2]
                ELSE times[1] + ('1 ' || kind)::INTERVAL END AS period_end
    FROM stamped
)
