-- Current daily impressions of the own brand and its rivals, beside the market's.
-- uses: brand_daily, category_daily, top_rivals_by_impressions
SELECT request_id, crawl_date, b.brand, b.day_impressions, m.total_impressions
FROM brand_daily b
JOIN category_daily m USING (request_id, crawl_date)
LEFT JOIN top_rivals_by_impressions t USING (request_id, brand)
JOIN report_requests r USING (request_id)
WHERE crawl_date >= r.period_start AND (b.brand = r.brand OR t.ranks IS NOT NULL)
