-- Distinct buy-box wins per client, channel and day, once all observations have arrived.
-- uses: keyed_observations, authorized_sellers
SELECT client_id, channel_id, crawl_date, count(*) AS wins, count(*) - count(source_rows) AS unauthorized_wins,
       (100 * unauthorized_wins / wins)::DECIMAL(30, 11)::DECIMAL(15, 2) AS unauthorized_percent
FROM (
    SELECT DISTINCT client_id, channel_id, sku, crawl_date, trim(lower(buybox), ' ') AS seller
    FROM keyed_observations
    WHERE buybox IS NOT NULL
)
LEFT JOIN authorized_sellers USING (client_id, seller)
GROUP BY client_id, channel_id, crawl_date
