-- Each product with the smallest product that it can reach along links in either direction.
-- uses: peer_entries
WITH RECURSIVE links AS (
    SELECT client_id, channel_id, sku, peer FROM peer_entries
    UNION
    SELECT client_id, channel_id, peer, sku FROM peer_entries
), reachable AS (
    SELECT client_id, channel_id, sku, sku AS origin FROM links
    UNION
    SELECT client_id, channel_id, peer, origin
    FROM reachable
    JOIN links USING (client_id, channel_id, sku)
    WHERE origin < peer
)
SELECT client_id, channel_id, sku, min(origin) AS cluster_sku,
       count(*) OVER (PARTITION BY client_id, channel_id, min(origin)) AS cluster_size
FROM reachable
GROUP BY client_id, channel_id, sku
