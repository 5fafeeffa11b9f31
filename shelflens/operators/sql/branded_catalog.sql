-- Catalog rows of the client's own country, paired with every mapping row of the listing.
SELECT c.client_id, c.channel_id, c.channel_sku_id, c.sku_title, c.category, c.sub_category,
       trim(lower(m.brand), ' ') AS brand
FROM pfm_vcm_master c
JOIN client_master k ON k.id = c.client_id AND lower(k.country) = lower(c.country_code)
JOIN client_level_brand_sku_mapping m USING (client_id, channel_id, channel_sku_id)
