WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME SELECT coalesce(item_id::VARCHAR, '') AS item_id, text FROM benchmark
    )
), placed AS (
    SELECT doc_id, item_id, len(words) AS n_words, place, words[place:place + 9] AS ahead
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM worded)
), windows AS (
    SELECT item_id, ahead AS passage FROM placed
    WHERE item_id IS NOT NULL AND len(ahead) = least(n_words, 10)
), hit AS (
    SELECT doc_id, windows.item_id, unnest(range(place, place + size)) AS place
    FROM placed CROSS JOIN (SELECT DISTINCT len(passage) AS size FROM windows)
        JOIN windows ON passage = ahead[:size]
    WHERE placed.item_id IS NULL AND size <= len(ahead)
), summed AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS ids
    FROM hit GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM worded LEFT JOIN summed USING (doc_id) WHERE item_id IS NULL
