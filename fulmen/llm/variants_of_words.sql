-- Needs a recursive WITH and occurrences(word); defines variants.
vocabulary AS MATERIALIZED (SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3),
shortened AS MATERIALIZED (
    SELECT word, place, left(word, place) || substring(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM vocabulary)
),
near AS (
    SELECT a.word, b.word AS other FROM shortened AS a JOIN shortened AS b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
),
offers AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM near JOIN vocabulary ON vocabulary.word = other
    GROUP BY near.word
),
formed AS MATERIALIZED (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(best_n >= 2 * n, best, NULL) AS form, if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM vocabulary LEFT JOIN offers USING (word)
),
walked(word, reached, steps) AS (
    SELECT word, word, 0 FROM formed
    UNION ALL
    SELECT walked.word, form, steps + 1 FROM walked JOIN formed ON formed.word = reached WHERE form IS NOT NULL
),
variants AS (
    SELECT word, form, arg_max(reached, steps) AS root, n, n_near, form_n FROM formed JOIN walked USING (word) GROUP BY ALL
)
