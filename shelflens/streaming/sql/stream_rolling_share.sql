-- Every brand's share of impressions in each seven-day window, once all observations have arrived.
-- uses: market_rows
SELECT *,
       (sum(impressions) OVER (PARTITION BY client_id, channel_id, category, window_end))::BIGINT AS market_impressions,
       coalesce(100 * impressions / nullif(market_impressions, 0), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS sov
FROM (
    SELECT client_id, channel_id, category, brand, crawl_date + later::INTEGER AS window_end,
           coalesce(sum(overall_impressions), 0)::BIGINT AS impressions
    FROM (SELECT *, unnest(range(7)) AS later FROM market_rows)
    GROUP BY ALL
)
