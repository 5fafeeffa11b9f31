-- Market facts, flagged as current, previous and of the request's own brand.
-- uses: market_facts
SELECT f.*, r.client_id, r.as_of, r.period_start, r.brand AS own_brand, f.brand = r.brand AS own,
       f.crawl_date >= r.period_start AS curr, r.period_start - f.crawl_date BETWEEN 1 AND 7 AS prev
FROM market_facts f
JOIN report_requests r USING (request_id)
