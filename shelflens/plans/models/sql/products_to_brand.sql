-- The rows of the brand attribution, each with the names that its prediction may be.
WITH names AS (
    SELECT client_id, channel_id, channel_sku_id AS sku, trim(lower(brand), ' ') AS name
    FROM client_level_brand_sku_mapping
    WHERE name <> '' AND channel_id IS NOT NULL AND sku IS NOT NULL
)
SELECT client_id, p.channel_id, p.sku,
       CASE WHEN count(DISTINCT name) FILTER (own) = 1 THEN min(name) FILTER (own) END AS mapped_brand,
       list(DISTINCT name) FILTER (name IS NOT NULL AND NOT own) AS choices
FROM (SELECT client_id, channel_id, channel_sku_id AS sku, sku_title FROM pfm_vcm_master) p
LEFT JOIN names n USING (client_id), LATERAL (SELECT n.channel_id = p.channel_id AND n.sku = p.sku AS own)
WHERE COLUMNS(p.*) IS NOT NULL
GROUP BY ALL
