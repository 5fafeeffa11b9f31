-- The shortest of all walks of up to four steps from the brand's products.
-- uses: branded_catalog, competitor_set
WITH RECURSIVE walks AS (
    SELECT request_id, channel_sku_id AS sku, 0 AS hops, channel_sku_id AS origin_sku
    FROM report_requests r
    JOIN branded_catalog c USING (client_id, channel_id, brand)
    WHERE lower(c.category) = r.category
    UNION
    SELECT w.request_id, prod_target, hops + 1, origin_sku
    FROM walks w
    JOIN competitor_set s ON s.request_id = w.request_id AND s.asin = w.sku
    WHERE hops < 4 AND prod_target IS NOT NULL
)
SELECT *
FROM walks
QUALIFY row_number() OVER (PARTITION BY request_id, sku ORDER BY hops, origin_sku) = 1
