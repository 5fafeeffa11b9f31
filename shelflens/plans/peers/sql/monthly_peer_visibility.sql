-- Each listed product's monthly impressions against the greatest among itself and its peers.
-- uses: peer_entries
WITH seen AS (
    SELECT client_id, channel_id, year(crawl_date) AS year, month(crawl_date) AS month, sku,
           sum(organic_impressions) AS organic, sum(paid_impressions) AS paid
    FROM sku_analytics
    GROUP BY ALL
), lists AS (
    SELECT e.client_id, e.channel_id, e.year, e.month, e.sku, count(DISTINCT e.peer) FILTER (e.peer <> e.sku) AS peers,
           max(coalesce(own.organic, 0))::BIGINT AS org_impr, max(coalesce(own.paid, 0))::BIGINT AS paid_impr,
           greatest(org_impr, max(coalesce(other.organic, 0))) AS top_organic,
           greatest(paid_impr, max(coalesce(other.paid, 0))) AS top_paid
    FROM peer_entries e
    LEFT JOIN seen own USING (client_id, channel_id, year, month, sku)
    LEFT JOIN (SELECT * RENAME (sku AS peer) FROM seen) other USING (client_id, channel_id, year, month, peer)
    WHERE e.year IS NOT NULL AND e.month BETWEEN 1 AND 12
    GROUP BY e.client_id, e.channel_id, e.year, e.month, e.sku
)
SELECT * EXCLUDE (top_organic, top_paid),
       coalesce(100 * org_impr / nullif(top_organic, 0), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS org_index,
       coalesce(100 * paid_impr / nullif(top_paid, 0), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS paid_index
FROM lists
