-- All pairs of a client's products on different channels, and of those similar enough, the best per channel.
-- uses: home_catalog, day_prices
WITH products AS (
    SELECT client_id, channel_id, sku,
           list_distinct(flatten(list(regexp_extract_all(lower(sku_title), '[\p{L}\p{M}\p{N}]+')))) AS words
    FROM home_catalog
    GROUP BY ALL
), pairs AS (
    SELECT client_id, a.channel_id, a.sku, b.channel_id AS other_channel_id, b.sku AS other_sku,
           len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) - shared AS either
    FROM products a JOIN products b USING (client_id)
    WHERE a.channel_id <> b.channel_id
), matches AS (
    SELECT * EXCLUDE (shared, either), shared / either AS similarity
    FROM pairs
    WHERE shared > 0 AND 10 * shared >= 7 * either
    QUALIFY 1 = row_number() OVER (
        PARTITION BY client_id, channel_id, sku, other_channel_id ORDER BY similarity DESC, other_sku
    )
)
SELECT m.*, count(theirs.price) AS shared_days,
       ((((100 * sum(theirs.price))::HUGEINT * 100000 // (100 * sum(ours.price) FILTER (theirs.price > 0))::HUGEINT + 5)
         // 10)::BIGINT * 0.01)::DECIMAL(15, 2) AS price_index
FROM matches m
LEFT JOIN day_prices ours ON ours.client_id = m.client_id AND ours.channel_id = m.channel_id AND ours.sku = m.sku
LEFT JOIN day_prices theirs ON theirs.client_id = m.client_id AND theirs.channel_id = m.other_channel_id
                           AND theirs.sku = m.other_sku AND theirs.crawl_date = ours.crawl_date
GROUP BY ALL
