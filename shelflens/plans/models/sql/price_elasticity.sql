-- The slope of log units on log price, both centred within each SKU.
-- uses: market_rows
WITH centred AS (
    SELECT client_id, channel_id, category, sub_category, sku,
           ln(price) - avg(ln(price)) OVER product AS x, ln(upd) - avg(ln(upd)) OVER product AS y,
           price > min(price) OVER product AS repriced
    FROM market_rows
    WHERE price > 0 AND upd > 0
    WINDOW product AS (PARTITION BY client_id, channel_id, category, sub_category, sku)
)
SELECT client_id, channel_id, category, sub_category, count(*) AS observations, count(DISTINCT sku) AS skus,
       CASE WHEN NOT bool_or(repriced) THEN NULL
            WHEN abs(sum(x * y) / sum(x * x)) < 1e-9 THEN 0
            ELSE sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY ALL
