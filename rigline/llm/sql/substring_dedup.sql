WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words
), runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER fifty AS run
    FROM placed
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER fifty = 50
), removed AS (
    SELECT doc_id, unnest(range(place, place + 50)) AS place
    FROM (SELECT * FROM runs QUALIFY min(doc_id) OVER (PARTITION BY run) < doc_id)
), remaining AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM document_words LEFT JOIN remaining USING (doc_id)
