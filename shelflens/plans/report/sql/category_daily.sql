-- Units and impressions of each request's market per day.
-- uses: market_facts
SELECT request_id, crawl_date, sum(unit_per_day)::BIGINT AS total_units,
       sum(overall_impressions)::BIGINT AS total_impressions
FROM market_facts
GROUP BY ALL
