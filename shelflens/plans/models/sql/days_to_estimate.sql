-- The rows of the units estimated from rank, without the estimate itself.
-- uses: observed_days
SELECT client_id, channel_id, sku, crawl_date, best_rank, units AS actual_units
FROM observed_days
WHERE best_rank IS NOT NULL AND (crawl_date > DATE '2025-01-26' OR units IS NULL)
