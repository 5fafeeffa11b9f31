-- Dated observations, once for every branded catalog row that has a category.
-- uses: branded_catalog
SELECT o.*, lower(c.category) AS category, c.sub_category, c.brand
FROM sku_analytics o
JOIN branded_catalog c ON c.client_id = o.client_id AND c.channel_id = o.channel_id AND c.channel_sku_id = o.sku
WHERE o.crawl_date IS NOT NULL AND c.category IS NOT NULL
