WITH RECURSIVE
-- include: letter_runs
, occurrences AS (SELECT word FROM letter_runs),
-- include: variants_of_words
SELECT * FROM variants
