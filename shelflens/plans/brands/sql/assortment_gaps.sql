-- The thirds of each sub-category's price range that earn revenue and hold no SKU of the requested brand.
-- uses: period_facts
WITH products AS (
    SELECT request_id, sub_category, sku, coalesce(bool_or(own), false) AS own,
           coalesce(sum(revenue) FILTER (curr), 0) AS earned, list(price ORDER BY price) FILTER (price > 0) AS prices,
           CAST((prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) * 0.5 AS DECIMAL(19, 3)) AS median
    FROM (SELECT * REPLACE (CAST(price AS DECIMAL(30, 2)) AS price) FROM period_facts)
    WHERE sub_category IS NOT NULL AND request_id IN (SELECT request_id FROM period_facts WHERE own)
    GROUP BY request_id, sub_category, sku
), tiered AS (
    SELECT *, 1 + 3 * (rank() OVER (shelf ORDER BY median) - 1) // count(*) OVER shelf AS tier
    FROM products
    WHERE median IS NOT NULL
    WINDOW shelf AS (PARTITION BY request_id, sub_category)
)
SELECT request_id, sub_category, CAST(tier AS INTEGER) AS price_tier, count(*) AS skus, min(median) AS low_price,
       max(median) AS high_price, CAST(sum(earned) AS DECIMAL(28, 2)) AS revenue,
       first(sku ORDER BY earned DESC, sku) AS leading_sku, CAST(max(earned) AS DECIMAL(28, 2)) AS leading_revenue
FROM tiered
GROUP BY request_id, sub_category, tier
HAVING sum(earned) > 0 AND NOT bool_or(own)
