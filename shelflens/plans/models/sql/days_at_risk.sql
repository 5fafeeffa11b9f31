-- The rows of the stock-out risk, without the risk itself.
-- uses: observed_days
SELECT client_id, channel_id, sku, crawl_date, tomorrow.is_out AS out_next_day
FROM observed_days today
LEFT JOIN (SELECT * REPLACE (crawl_date - 1 AS crawl_date) FROM observed_days) tomorrow
    USING (client_id, channel_id, sku, crawl_date)
WHERE crawl_date > DATE '2025-01-26' AND NOT today.is_out
