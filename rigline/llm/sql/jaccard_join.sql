WITH RECURSIVE shingled AS (
    SELECT DISTINCT doc_id,
        translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id, string_agg(word, ' ') OVER three AS shingle
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM document_words)
        WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
        QUALIFY count(*) OVER three = 3 OR place = 1
    )
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingled
), linked AS (
    SELECT a.doc_id, b.doc_id AS other, a.n, 2 * count(*) = a.n + b.n AS is_same
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reachable.doc_id, linked.other FROM reachable JOIN linked ON reachable.other = linked.doc_id
)
SELECT doc_id, coalesce(max(n), 0) AS n_shingles, min(other) AS component_id,
    coalesce(min(other) FILTER (is_same), doc_id) AS same_as
FROM reachable LEFT JOIN linked USING (doc_id, other)
GROUP BY doc_id
