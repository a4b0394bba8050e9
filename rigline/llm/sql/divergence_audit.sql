WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), found AS (
    SELECT number, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term FROM found GROUP BY ALL HAVING count(DISTINCT number) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counted AS (
    SELECT lang, source, term, count(number)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN found USING (lang, source, term) GROUP BY ALL
), in_source AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counted
), in_language AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 1) // sum(sum(n) + 1) OVER (PARTITION BY lang) AS q
    FROM counted GROUP BY lang, term
), sums AS (
    SELECT lang, own.source, other.source AS item,
        sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM in_source own JOIN in_source other USING (lang, term) GROUP BY ALL
), scored AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
        LEFT JOIN sums USING (lang, source, item)
    WHERE item != source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM in_source JOIN in_language USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM scored QUALIFY part = 'pair' OR rank <= 200
