-- Each product's day price against the median day price of that month's peers.
-- uses: day_prices, peer_entries
SELECT client_id, channel_id, own.sku, crawl_date, own.price, count(*) AS priced_peers,
       median(other.price::DOUBLE)::DECIMAL(19, 3) AS peer_median,
       (100 * own.price / peer_median)::DECIMAL(30, 10)::DECIMAL(15, 2) AS price_index
FROM day_prices own
JOIN (SELECT DISTINCT * FROM peer_entries WHERE peer <> sku) USING (client_id, channel_id, sku)
JOIN (SELECT * RENAME (sku AS peer) FROM day_prices) other USING (client_id, channel_id, peer, crawl_date)
WHERE year = year(crawl_date) AND month = month(crawl_date)
GROUP BY client_id, channel_id, own.sku, crawl_date, own.price
