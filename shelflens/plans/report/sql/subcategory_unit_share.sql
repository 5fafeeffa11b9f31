-- The own brand's unit share in every sub-category.
-- uses: subcategory_units
SELECT request_id, sub_category, curr_share AS subcat_curr_value, prev_share AS subcat_prev_value
FROM subcategory_units
