-- Out days against the mean units of the in-stock days in the fortnight before each.
-- uses: stock_days
SELECT client_id, channel_id, sku, count(*) AS out_days, count(baseline) AS estimated_days,
       coalesce(sum(baseline), 0) AS expected_units,
       coalesce(sum(units) FILTER (baseline IS NOT NULL), 0)::BIGINT AS sold_units
FROM (
    SELECT *, (
        SELECT avg(e.units)
        FROM stock_days e
        WHERE e.client_id = d.client_id AND e.channel_id = d.channel_id AND e.sku = d.sku
          AND NOT e.is_out AND d.crawl_date - e.crawl_date BETWEEN 1 AND 14
    ) AS baseline
    FROM stock_days d
    WHERE is_out
)
GROUP BY ALL
