-- The true numbers of products and sellers that the sketches estimate.
SELECT channel_id, week_start, count(*) AS observations, count(DISTINCT sku) AS skus,
       count(DISTINCT trim(lower(buybox), ' ')) AS sellers
FROM (SELECT *, date_trunc('week', crawl_date)::DATE AS week_start FROM sku_analytics)
WHERE channel_id IS NOT NULL AND crawl_date IS NOT NULL
GROUP BY channel_id, ROLLUP (week_start)
