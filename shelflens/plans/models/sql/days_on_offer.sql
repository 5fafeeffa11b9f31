-- The days of each market's listings that have units, a price and paid impressions, and are not out of stock.
-- uses: branded_catalog, keyed_observations
WITH listings AS (
    SELECT client_id, channel_id, lower(category) AS category, channel_sku_id AS sku, list(DISTINCT brand) AS brands
    FROM branded_catalog
    WHERE category IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT client_id, channel_id, sku, crawl_date, max(greatest(upd, 0)) FILTER (upd IS NOT NULL) AS units,
           min(price) FILTER (price > 0) AS price, max(paid_impressions) AS paid
    FROM keyed_observations
    GROUP BY ALL
    HAVING count(*) FILTER (availability = 'unavailable') = 0
)
SELECT * FROM listings JOIN days USING (client_id, channel_id, sku)
WHERE COLUMNS(['units', 'price', 'paid']) IS NOT NULL
