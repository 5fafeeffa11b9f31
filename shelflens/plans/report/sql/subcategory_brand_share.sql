-- Every brand's current units and share in the top sub-categories.
-- uses: period_facts, top_subcategories
SELECT request_id, sub_category, brand, sum(unit_per_day)::BIGINT AS brand_vol, total_subcat_upd AS sub_cat_vol,
       coalesce(100 * brand_vol / nullif(sub_cat_vol, 0), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS sub_cat_brand_percent
FROM period_facts
JOIN top_subcategories USING (request_id, sub_category)
WHERE curr
GROUP BY request_id, sub_category, brand, total_subcat_upd
