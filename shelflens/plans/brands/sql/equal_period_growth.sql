-- Every brand's units in the current period and in equally many days before it.
-- uses: market_rows
SELECT request_id, m.brand, coalesce(sum(upd) FILTER (crawl_date >= period_start), 0)::BIGINT AS current_upd,
       coalesce(sum(upd) FILTER (crawl_date < period_start), 0)::BIGINT AS prev_upd,
       (100 * (current_upd - prev_upd) / nullif(prev_upd, 0))::DECIMAL(30, 11)::DECIMAL(15, 2) AS brand_change
FROM report_requests r
JOIN market_rows m USING (client_id, channel_id, category)
WHERE period_start <= as_of AND crawl_date <= as_of AND period_start - crawl_date <= as_of - period_start + 1
GROUP BY request_id, m.brand
