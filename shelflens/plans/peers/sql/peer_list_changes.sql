-- The peers that are in exactly one of a product's lists of two consecutive months.
-- uses: peer_entries
WITH lists AS (
    SELECT client_id, channel_id, sku, year, month, list(DISTINCT peer) AS peers
    FROM peer_entries
    WHERE month BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT client_id, channel_id, sku AS asin, later.year, later.month, peer AS prod_target,
       if(peer IN later.peers, 'added', 'dropped') AS change_kind
FROM lists later
JOIN lists earlier USING (client_id, channel_id, sku), unnest(later.peers || earlier.peers) either (peer)
WHERE (later.year - earlier.year) * 12 + later.month - earlier.month = 1
  AND peer <> sku AND (peer IN later.peers) <> (peer IN earlier.peers)
