-- The effects of each sub-category's weight (w) and of the brand's share within it (s).
-- uses: subcategory_units
SELECT request_id, sub_category, 100 * (w - prev_w) * prev_s AS mix_effect, 100 * w * (s - prev_s) AS rate_effect
FROM (
    SELECT request_id, sub_category,
           coalesce(all_curr / nullif(sum(all_curr) OVER (PARTITION BY request_id), 0), 0) AS w,
           coalesce(all_prev / nullif(sum(all_prev) OVER (PARTITION BY request_id), 0), 0) AS prev_w,
           coalesce(own_curr / nullif(all_curr, 0), 0) AS s, coalesce(own_prev / nullif(all_prev, 0), 0) AS prev_s
    FROM subcategory_units
    WHERE has_curr OR has_prev
)
