-- Observations that name a listing and a day.
SELECT *
FROM sku_analytics
WHERE client_id IS NOT NULL AND channel_id IS NOT NULL AND sku IS NOT NULL AND crawl_date IS NOT NULL
