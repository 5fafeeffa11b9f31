-- Own and total units of each sub-category, and the own shares.
-- uses: period_facts
SELECT request_id, sub_category,
       coalesce(sum(unit_per_day) FILTER (own AND curr), 0)::BIGINT AS own_curr,
       coalesce(sum(unit_per_day) FILTER (own AND prev), 0)::BIGINT AS own_prev,
       coalesce(sum(unit_per_day) FILTER (curr), 0)::BIGINT AS all_curr,
       coalesce(sum(unit_per_day) FILTER (prev), 0)::BIGINT AS all_prev,
       bool_or(curr) AS has_curr, bool_or(prev) AS has_prev,
       coalesce(100 * own_curr / nullif(all_curr, 0), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS curr_share,
       coalesce(100 * own_prev / nullif(all_prev, 0), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS prev_share
FROM period_facts
GROUP BY request_id, sub_category
