-- Runs of priced days with the same price.
-- uses: day_prices
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, channel_id, sku ORDER BY crawl_date)
              - row_number() OVER (PARTITION BY client_id, channel_id, sku, price ORDER BY crawl_date) AS run
    FROM day_prices
), periods AS (
    SELECT client_id, channel_id, sku, min(crawl_date) AS valid_from,
           lead(min(crawl_date)) OVER history - 1 AS valid_to,
           price, count(*) AS priced_days, lag(price) OVER history AS previous_price
    FROM runs
    GROUP BY client_id, channel_id, sku, price, run
    WINDOW history AS (PARTITION BY client_id, channel_id, sku ORDER BY min(crawl_date))
)
SELECT *, (100 * (price - previous_price) / previous_price)::DECIMAL(30, 10)::DECIMAL(15, 2) AS change_percent
FROM periods
