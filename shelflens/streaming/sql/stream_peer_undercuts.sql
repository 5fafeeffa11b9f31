-- Days on which any observation of a peer is at most 75% of any observation of the product.
-- uses: peer_entries
SELECT DISTINCT client_id, channel_id, crawl_date, own.sku, peer AS peer_sku
FROM sku_analytics own
JOIN peer_entries USING (client_id, channel_id, sku)
JOIN (SELECT * RENAME (sku AS peer) FROM sku_analytics) other USING (client_id, channel_id, peer, crawl_date)
WHERE peer <> own.sku AND year = year(crawl_date) AND month = month(crawl_date)
  AND other.price > 0 AND other.price <= own.price * 0.75
