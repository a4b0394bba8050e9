SELECT doc_id, first(doc_id) OVER by_preference AS keep_id,
    count(*) OVER (PARTITION BY squeezed) AS group_size,
    row_number() OVER by_preference = 1 AS kept, sha256(squeezed) AS text_sha256
FROM (SELECT *, coalesce(array_to_string(words, ''), '') AS squeezed FROM document_words)
WINDOW by_preference AS (PARTITION BY squeezed ORDER BY length(text) DESC, doc_id)
