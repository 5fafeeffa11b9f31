-- Each growth rate, with the step that brings their sum back to zero.
-- uses: brand_growth
SELECT request_id, 100 AS cat_curr_value, 100 AS cat_prev_value, brand, brand_change, 'others' AS other_brands,
       (-sum(brand_change) OVER (PARTITION BY request_id))::DECIMAL(15, 2) AS ms_others
FROM brand_growth
