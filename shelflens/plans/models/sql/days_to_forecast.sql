-- The rows of the units forecast, without the forecast itself.
-- uses: observed_days
SELECT client_id, channel_id, sku, crawl_date AS forecast_date, last_units, units AS actual_units
FROM (
    SELECT client_id, channel_id, sku, arg_max(units, d.crawl_date) AS last_units,
           DATE '2025-02-02' + unnest([1, 2, 3, 4, 5, 6, 7]) AS crawl_date
    FROM observed_days d
    WHERE d.crawl_date <= DATE '2025-02-02' AND units IS NOT NULL
    GROUP BY client_id, channel_id, sku
)
LEFT JOIN observed_days USING (client_id, channel_id, sku, crawl_date)
