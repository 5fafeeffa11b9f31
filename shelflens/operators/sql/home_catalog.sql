-- Catalog rows of the client's own country that name a whole listing.
SELECT c.client_id, c.channel_id, c.channel_sku_id AS sku, c.sku_title, c.category, c.sub_category
FROM pfm_vcm_master c
JOIN client_master k ON k.id = c.client_id AND lower(k.country) = lower(c.country_code)
WHERE c.channel_id IS NOT NULL AND c.channel_sku_id IS NOT NULL
