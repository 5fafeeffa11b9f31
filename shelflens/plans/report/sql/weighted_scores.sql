-- Scores weighted by organic impressions, for the whole brand and for each of its sub-categories.
-- uses: sku_scores
SELECT request_id, whole_brand, sub_category,
       max(mean) FILTER (score = 'dq_score' AND curr) AS curr_dq_score,
       max(mean) FILTER (score = 'dq_score' AND NOT curr) AS prev_dq,
       max(mean) FILTER (score = 'visibility_score' AND curr) AS curr_visibility_score,
       max(mean) FILTER (score = 'visibility_score' AND NOT curr) AS prev_visibility_score,
       max(mean) FILTER (score = 'availability_score' AND curr) AS curr_availability,
       max(mean) FILTER (score = 'availability_score' AND NOT curr) AS prev_availability,
       max(mean) FILTER (score = 'buyability_score' AND curr) AS curr_buyability,
       max(mean) FILTER (score = 'buyability_score' AND NOT curr) AS prev_buyability,
       max(mean) FILTER (score = 'pricing_score' AND curr) AS curr_pricing,
       max(mean) FILTER (score = 'pricing_score' AND NOT curr) AS prev_pricing
FROM (
    SELECT request_id, curr, score, sub_category, grouping(sub_category) = 1 AS whole_brand,
           (sum(points * organic) / nullif(sum(organic), 0))::DECIMAL(30, 11)::DECIMAL(15, 2) AS mean
    FROM sku_scores UNPIVOT (points FOR score IN (COLUMNS('_score$')))
    GROUP BY request_id, curr, score, ROLLUP (sub_category)
)
GROUP BY ALL
