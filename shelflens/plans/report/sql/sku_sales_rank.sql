-- Products numbered by their units on the days that the marketplace ranked them.
-- uses: period_facts
SELECT * EXCLUDE (prev_upd),
       row_number() OVER (PARTITION BY request_id ORDER BY curr_upd DESC, sku, sku_title, brand) AS curr_bsr,
       row_number() OVER (PARTITION BY request_id ORDER BY prev_upd DESC, sku, sku_title, brand) AS prev_bsr
FROM (
    SELECT request_id, sku, sku_title, brand, sum(if(curr, unit_per_day, 0))::BIGINT AS curr_upd,
           sum(if(prev, unit_per_day, 0)) AS prev_upd
    FROM period_facts
    WHERE bsr_2 IS NOT NULL
    GROUP BY ALL
)
