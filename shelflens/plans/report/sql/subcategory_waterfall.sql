-- Own shares in the top sub-categories that have current rows, beside those of the whole market.
-- uses: market_share, top_subcategories, subcategory_units
SELECT request_id, curr_ms_vol AS cat_curr_value, prev_ms_vol AS cat_prev_value, sub_category,
       curr_share AS subcat_curr_value, prev_share AS subcat_prev_value
FROM top_subcategories
JOIN subcategory_units USING (request_id, sub_category)
JOIN market_share USING (request_id)
WHERE has_curr
