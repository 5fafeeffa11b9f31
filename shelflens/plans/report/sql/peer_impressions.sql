-- Impressions summed over every pairing of a top product, a peer-list row and the peer's facts.
-- uses: top_products, competitor_set, period_facts
SELECT t.request_id, t.sku, f.sku AS comp_sku, c.type,
       sum(if(curr, organic_impressions, 0))::BIGINT AS curr_org_impr,
       sum(if(prev, organic_impressions, 0))::BIGINT AS prev_org_impr,
       sum(if(curr, paid_impressions, 0))::BIGINT AS curr_paid_impr,
       sum(if(prev, paid_impressions, 0))::BIGINT AS prev_paid_impr
FROM top_products t
JOIN competitor_set c ON c.request_id = t.request_id AND c.asin = t.sku
JOIN period_facts f ON f.request_id = c.request_id AND f.sku = c.prod_target
GROUP BY ALL
