-- The change in the own brand's revenue, split by cause SKU by SKU.
-- uses: period_facts
WITH skus AS (
    SELECT request_id, sku, sum(if(prev, revenue, 0)) AS r0, sum(if(curr, revenue, 0)) AS r1,
           sum(if(prev, unit_per_day, 0)) AS u0, sum(if(curr, unit_per_day, 0)) AS u1,
           if(u0 > 0 AND u1 > 0, (u1 - u0) * (r0 / u0), 0)::DECIMAL(30, 7)::DECIMAL(28, 2) AS volume
    FROM period_facts
    WHERE own AND (curr OR prev)
    GROUP BY request_id, sku
)
SELECT request_id, sum(r0)::DECIMAL(28, 2) AS prev_revenue, sum(volume)::DECIMAL(28, 2) AS volume_effect,
       sum(if((u0 > 0) = (u1 > 0), r1 - r0 - volume, 0))::DECIMAL(28, 2) AS price_effect,
       sum(if(u0 <= 0 AND u1 > 0, r1 - r0, 0))::DECIMAL(28, 2) AS started_effect,
       sum(if(u0 > 0 AND u1 <= 0, r1 - r0, 0))::DECIMAL(28, 2) AS stopped_effect,
       sum(r1)::DECIMAL(28, 2) AS curr_revenue
FROM skus
GROUP BY ALL
