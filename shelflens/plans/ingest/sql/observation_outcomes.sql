-- Every observation with the first outcome that applies to it.
SELECT *, [dq_score, visibility_score, availability_score, buyability_score, pricing_score] AS scores,
       CASE WHEN client_id IS NULL OR channel_id IS NULL OR sku IS NULL OR crawl_date IS NULL THEN 'missing_key'
            WHEN list_min(scores) < 0 OR list_max(scores) > 100 OR rating < 0 OR rating > 5 THEN 'out_of_range'
            WHEN row_number() OVER (PARTITION BY o) > 1 THEN 'repeat'
            ELSE 'loaded' END AS outcome
FROM sku_analytics o
