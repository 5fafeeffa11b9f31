-- The lowest positive price of each listing and day.
-- uses: keyed_observations
SELECT client_id, channel_id, sku, crawl_date, min(price) AS price
FROM keyed_observations
WHERE price > 0
GROUP BY ALL
