-- Current daily units of the own brand and its rivals, beside the market's.
-- uses: brand_daily, category_daily, top_rivals_by_units
SELECT request_id, crawl_date, b.brand, b.day_upd, m.total_units
FROM brand_daily b
JOIN category_daily m USING (request_id, crawl_date)
LEFT JOIN top_rivals_by_units t USING (request_id, brand)
JOIN report_requests r USING (request_id)
WHERE crawl_date >= r.period_start AND (b.brand = r.brand OR t.ranks IS NOT NULL)
