-- Every run of letters in the documents, with A-Z lower-cased; defines letter_runs.
letter_runs AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\xC0-\xFF]+'
    )) AS word
    FROM documents
)
