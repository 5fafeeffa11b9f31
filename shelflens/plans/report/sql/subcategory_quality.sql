-- Weighted scores in the top sub-categories where the own brand has rows on any day.
-- uses: period_facts, top_subcategories, weighted_scores
SELECT request_id, sub_category, coalesce(COLUMNS('^(curr|prev)_.*'), 0) AS '\0'
FROM (SELECT DISTINCT request_id, sub_category FROM period_facts WHERE own)
SEMI JOIN top_subcategories USING (request_id, sub_category)
LEFT JOIN weighted_scores USING (request_id, sub_category)
