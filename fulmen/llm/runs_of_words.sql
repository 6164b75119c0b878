-- Five equal words at a distance, five more one word on, and so on, make a stretch with that period.
-- Needs worded(doc_id, words); defines run_report.
numbered AS MATERIALIZED (
    SELECT doc_id, place, word, string_agg(word, ' ') OVER five AS phrase, count(*) OVER five = 5 AS is_whole
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
echoes AS (
    SELECT a.doc_id, a.place, b.place - a.place AS period,
           a.place - row_number() OVER (PARTITION BY a.doc_id, b.place - a.place ORDER BY a.place) AS stretch
    FROM numbered AS a JOIN numbered AS b ON a.doc_id = b.doc_id AND a.phrase = b.phrase AND a.place < b.place
    WHERE b.is_whole
),
runs AS MATERIALIZED (
    SELECT doc_id, start, length, min(period) AS period
    FROM (SELECT doc_id, period, min(place) AS start, count(*) + 4 + period AS length FROM echoes GROUP BY doc_id, period, stretch)
    WHERE length >= greatest(6, 4 * period)
    GROUP BY ALL
),
listed AS (
    SELECT doc_id, count(*) AS n_runs, first({start: start, length: length, period: period} ORDER BY -length, start, period) AS longest,
           string_agg(concat(start, ',', length, ',', period, chr(10)), '' ORDER BY start, period) AS lines
    FROM runs
    GROUP BY doc_id
),
collapsed AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS rest
    FROM numbered ANTI JOIN (SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs) USING (doc_id, place)
    GROUP BY doc_id
),
run_report AS (
    SELECT doc_id, coalesce(n_runs, 0) AS n_runs, longest.start AS start, longest.length AS length, longest.period AS period,
           1000 * longest.length // longest.period AS exponent_milli,
           sha256(coalesce(lines, '')) AS runs_sha256, sha256(coalesce(rest, '')) AS collapsed_sha256
    FROM worded LEFT JOIN listed USING (doc_id) LEFT JOIN collapsed USING (doc_id)
)
