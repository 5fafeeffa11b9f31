-- Units and impressions of each request's market per day and brand.
-- uses: market_facts
SELECT request_id, crawl_date, brand, sum(unit_per_day)::BIGINT AS day_upd,
       sum(overall_impressions)::BIGINT AS day_impressions
FROM market_facts
GROUP BY ALL
