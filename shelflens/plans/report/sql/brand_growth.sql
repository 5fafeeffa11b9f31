-- Unit growth of the own brand and its rivals; 0 if a period has no rows.
-- uses: period_facts, top_rivals_by_units
SELECT request_id, category, brand, coalesce(later, 0)::BIGINT AS current_upd, coalesce(earlier, 0)::BIGINT AS prev_upd,
       coalesce(100 * (later - earlier) / nullif(earlier, 0), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS brand_change
FROM (
    SELECT request_id, lower(category) AS category, brand,
           sum(unit_per_day) FILTER (curr) AS later, sum(unit_per_day) FILTER (prev) AS earlier
    FROM period_facts
    LEFT JOIN top_rivals_by_units USING (request_id, brand)
    WHERE own OR ranks IS NOT NULL
    GROUP BY ALL
)
