-- Mean rating over the window and mean price per period, of every SKU in the market.
-- uses: period_facts
SELECT request_id, sku, coalesce(avg(rating), 0)::DECIMAL(30, 9)::DECIMAL(15, 1) AS rating,
       coalesce(avg(price) FILTER (curr), 0)::DECIMAL(30, 9)::DECIMAL(15, 2) AS curr_lates_price,
       nullif(avg(price) FILTER (prev), 0)::DECIMAL(30, 9)::DECIMAL(15, 2) AS prev_lates_price
FROM period_facts
GROUP BY ALL
