-- Three-word phrases within runs of words and spaces, by how much more of a brand's reviews hold them.
-- uses: market_rows
WITH reviews AS (
    SELECT *, count(*) OVER (PARTITION BY client_id, channel_id, category, brand) AS of_brand,
           count(*) OVER (PARTITION BY client_id, channel_id, category) AS of_market
    FROM (SELECT DISTINCT client_id, channel_id, category, brand, sku, review FROM market_rows)
    WHERE brand IS NOT NULL AND review IS NOT NULL
), runs AS (
    SELECT *, regexp_extract_all(unnest(regexp_extract_all(lower(review), '[\p{L}\p{M}\p{N} ]+')), '[^ ]+') AS words
    FROM reviews
), counted AS (
    SELECT client_id, channel_id, category, brand, phrase, of_brand, of_market,
           count(DISTINCT (sku, review)) AS mentions
    FROM runs, unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS p(phrase)
    GROUP BY ALL
), shares AS (
    SELECT *, (20000 * mentions + of_brand) // (2 * of_brand) AS ours,
           (20000 * sum(mentions) OVER (PARTITION BY client_id, channel_id, category, phrase) + of_market)::BIGINT
           // (2 * of_market) AS theirs
    FROM counted
)
SELECT client_id, channel_id, category, brand, phrase,
       row_number() OVER (PARTITION BY client_id, channel_id, category, brand ORDER BY ours - theirs DESC, phrase)::INT
       AS phrase_rank,
       mentions, (ours * 0.01)::DECIMAL(15, 2) AS brand_percent, (theirs * 0.01)::DECIMAL(15, 2) AS market_percent
FROM shares
WHERE mentions >= 3 AND ours > theirs
QUALIFY phrase_rank <= 5
