-- The two periods of sku_scores side by side, for every SKU that the own brand has in the window.
-- uses: period_facts, sku_scores
SELECT s.*,
       coalesce(c.dq_score, 0) AS curr_avg_dq, coalesce(p.dq_score, 0) AS prev_avg_dq,
       coalesce(c.organic, 0) AS curr_avg_org_impr, coalesce(p.organic, 0) AS prev_avg_org_impr,
       coalesce(c.paid, 0) AS curr_avg_paid_impr, coalesce(p.paid, 0) AS prev_avg_paid_impr,
       coalesce(c.visibility_score, 0) AS curr_avg_visibility_score,
       coalesce(p.visibility_score, 0) AS prev_avg_visibility_score,
       coalesce(c.availability_score, 0) AS curr_avg_availability_score,
       coalesce(p.availability_score, 0) AS prev_avg_availability_score,
       coalesce(c.buyability_score, 0) AS curr_avg_buyability_score,
       coalesce(p.buyability_score, 0) AS prev_avg_buyability_score,
       coalesce(c.pricing_score, 0) AS curr_avg_pricing_score,
       coalesce(p.pricing_score, 0) AS prev_avg_pricing_score
FROM (SELECT DISTINCT request_id, sku, sub_category FROM period_facts WHERE own) s
LEFT JOIN (FROM sku_scores WHERE curr) c
  ON c.request_id = s.request_id AND c.sku = s.sku AND c.sub_category IS NOT DISTINCT FROM s.sub_category
LEFT JOIN (FROM sku_scores WHERE NOT curr) p
  ON p.request_id = s.request_id AND p.sku = s.sku AND p.sub_category IS NOT DISTINCT FROM s.sub_category
