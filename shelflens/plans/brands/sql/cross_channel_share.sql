-- Current units of the request's category on all of the client's channels, at four grains.
-- uses: market_rows
SELECT request_id, ['both', 'channel', 'sub_category', 'total'][grouping(m.channel_id, sub_category) + 1] AS grain,
       m.channel_id, sub_category, coalesce(sum(upd), 0)::BIGINT AS market_units,
       coalesce(sum(upd) FILTER (m.brand = r.brand), 0)::BIGINT AS own_units,
       coalesce(100 * own_units / nullif(market_units, 0), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS unit_share
FROM report_requests r
JOIN market_rows m USING (client_id, category)
WHERE as_of - crawl_date BETWEEN 0 AND 28 AND crawl_date >= period_start
GROUP BY request_id, CUBE (m.channel_id, sub_category)
