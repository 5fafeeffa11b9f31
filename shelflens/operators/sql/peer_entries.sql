-- Peer-list rows of the client's own country that name both a product and a peer.
SELECT p.client_id, p.channel_id, p.year, p.month, p.asin AS sku, p.prod_target AS peer
FROM comp_sku_list_month_level p
JOIN client_master k ON k.id = p.client_id AND lower(k.country) = lower(p.country_code)
WHERE p.channel_id IS NOT NULL AND p.asin IS NOT NULL AND p.prod_target IS NOT NULL
