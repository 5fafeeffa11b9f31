-- Every market fact with a buy-box winner, as authorized or not.
-- uses: period_facts, authorized_sellers
SELECT f.request_id, f.sku, f.crawl_date, if(s.seller IS NULL, 'u', 'a') AS bb_type
FROM period_facts f
LEFT JOIN authorized_sellers s ON s.client_id = f.client_id AND s.seller = trim(lower(f.buybox), ' ')
WHERE f.buybox IS NOT NULL
