-- The three sub-categories with most current own units.
-- uses: subcategory_units
SELECT request_id, sub_category, own_curr AS curr_vol, curr_share AS curr_ms_share, prev_share AS prev_ms_share,
       all_curr AS total_subcat_upd
FROM subcategory_units
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY own_curr DESC, sub_category NULLS LAST) <= 3
