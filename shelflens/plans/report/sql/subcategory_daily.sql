-- Current daily units of all brands in the top sub-categories.
-- uses: period_facts, top_subcategories
SELECT request_id, sub_category, crawl_date, sum(unit_per_day)::BIGINT AS day_upd
FROM period_facts
JOIN top_subcategories USING (request_id, sub_category)
WHERE curr
GROUP BY ALL
