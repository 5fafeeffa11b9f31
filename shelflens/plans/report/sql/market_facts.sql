-- Each request's observations of its 29 days, once for every branded catalog row of its category.
-- uses: branded_catalog
SELECT r.request_id, c.sku_title, c.category, c.sub_category, c.brand, o.sku, o.channel_id, o.crawl_date,
       o.dq_score, o.visibility_score, o.availability_score, o.buyability_score, o.pricing_score,
       coalesce(COLUMNS('_impressions$'), 0) AS '\0', coalesce(o.upd, 0) AS unit_per_day,
       coalesce(o.price, 0) AS price, coalesce(o.revenue, 0) AS revenue, o.availability, o.bsr_2, o.rating,
       coalesce(o.rating_count, 0) AS rating_count, o.buybox, o.review
FROM report_requests r
JOIN branded_catalog c ON c.client_id = r.client_id AND c.channel_id = r.channel_id AND lower(c.category) = r.category
JOIN sku_analytics o ON o.client_id = c.client_id AND o.channel_id = c.channel_id AND o.sku = c.channel_sku_id
WHERE r.as_of - o.crawl_date BETWEEN 0 AND 28
