-- The brands with the five greatest shares in each top sub-category.
-- uses: subcategory_brand_share
SELECT * EXCLUDE (brand_vol, sub_cat_vol),
       dense_rank() OVER (PARTITION BY request_id, sub_category ORDER BY sub_cat_brand_percent DESC) AS brand_rank
FROM subcategory_brand_share
QUALIFY brand_rank <= 5
