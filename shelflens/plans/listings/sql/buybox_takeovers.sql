-- Days won only by unauthorized sellers, grouped by the authorized days around them.
-- uses: keyed_observations, authorized_sellers
WITH days AS (
    SELECT client_id, channel_id, sku, crawl_date, count(source_rows) > 0 AS held,
           min(price) FILTER (price > 0) AS lowest,
           min(price) FILTER (price > 0 AND source_rows > 0) AS held_price
    FROM (SELECT *, trim(lower(buybox), ' ') AS seller FROM keyed_observations WHERE buybox IS NOT NULL)
    LEFT JOIN authorized_sellers USING (client_id, seller)
    GROUP BY ALL
), placed AS (
    SELECT *, max(crawl_date) FILTER (held) OVER earlier AS last_held,
           min(crawl_date) FILTER (held) OVER later AS regained_date,
           arg_max(held_price, crawl_date) OVER earlier AS price_before
    FROM days
    WINDOW earlier AS (PARTITION BY client_id, channel_id, sku ORDER BY crawl_date),
           later AS (PARTITION BY client_id, channel_id, sku ORDER BY crawl_date DESC)
)
SELECT client_id, channel_id, sku, min(crawl_date) AS start_date, max(crawl_date) AS end_date, count(*) AS lost_days,
       regained_date, price_before, min(lowest) AS lowest_price,
       (100 * (1 - lowest_price / price_before))::DECIMAL(30, 10)::DECIMAL(15, 2) AS undercut_percent
FROM placed
WHERE NOT held AND last_held IS NOT NULL
GROUP BY client_id, channel_id, sku, regained_date, price_before
