-- Out days, grouped by the next in-stock day.
-- uses: stock_days
SELECT client_id, channel_id, sku, min(crawl_date) AS start_date, max(crawl_date) AS end_date, count(*) AS out_days,
       back_date
FROM (
    SELECT *, min(crawl_date) FILTER (NOT is_out) OVER later AS back_date
    FROM stock_days
    WINDOW later AS (PARTITION BY client_id, channel_id, sku ORDER BY crawl_date DESC)
)
WHERE is_out
GROUP BY ALL
