-- Mean scores and impression sums of the own brand's SKUs in each period that has rows.
-- uses: period_facts
SELECT request_id, sku, sub_category, curr, coalesce(avg(COLUMNS('_score$')), 0) AS '\0',
       sum(organic_impressions)::BIGINT AS organic, sum(paid_impressions)::BIGINT AS paid
FROM period_facts
WHERE own AND (curr OR prev)
GROUP BY ALL
