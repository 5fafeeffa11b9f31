-- The percentage of rows with a known availability that were out of stock, per SKU and period.
-- uses: period_facts
SELECT request_id, sku,
       coalesce(avg(points) FILTER (curr), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS curr_oos,
       coalesce(avg(points) FILTER (prev), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS prev_oos
FROM (SELECT *, 100 * (availability = 'unavailable')::INTEGER AS points FROM period_facts)
GROUP BY ALL
