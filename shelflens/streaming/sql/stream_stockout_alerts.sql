-- Runs of at least three consecutive out days, once all observations have arrived.
-- uses: keyed_observations
WITH out_days AS (
    SELECT DISTINCT client_id, channel_id, sku, crawl_date FROM keyed_observations WHERE availability = 'unavailable'
), starts AS (
    FROM out_days
    EXCEPT
    SELECT client_id, channel_id, sku, crawl_date + 1 FROM out_days
)
SELECT client_id, channel_id, sku, s.crawl_date AS start_date, max(d.crawl_date) AS end_date, count(*) AS out_days
FROM out_days d
ASOF JOIN starts s USING (client_id, channel_id, sku, crawl_date)
GROUP BY ALL
HAVING count(*) >= 3
