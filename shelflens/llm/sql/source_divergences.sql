-- Each source's L1 distances to the others of its language, and the 50 terms that it overuses most, in billionths.
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) + 5 AS smoothed FROM uses GROUP BY lang, term HAVING count(DISTINCT document) >= 30
), in_language AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * smoothed // sum(smoothed) OVER (PARTITION BY lang) AS q FROM kept
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counted AS (
    SELECT lang, source, term, q, count(document) AS used
    FROM sources JOIN in_language USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), in_source AS (
    SELECT *, 1 + 1000000000::HUGEINT * (used + 5) // sum(used + 5) OVER (PARTITION BY lang, source) AS p FROM counted
), distances AS (
    SELECT lang, one.source, other.source AS item, sum(abs(one.p - other.p)) AS value
    FROM in_source AS one JOIN in_source AS other USING (lang, term)
    GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM in_source WHERE used > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
