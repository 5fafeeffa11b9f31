-- Daily totals of every brand, once all observations have arrived.
-- uses: market_rows
SELECT client_id, channel_id, category, brand, crawl_date, count(*) AS observations,
       coalesce(sum(upd), 0)::BIGINT AS day_upd, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS day_revenue,
       coalesce(sum(overall_impressions), 0)::BIGINT AS day_impressions
FROM market_rows
GROUP BY ALL
