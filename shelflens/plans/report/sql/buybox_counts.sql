-- Buy-box wins of each top SKU, once for every place that the SKU holds.
-- uses: top_products, seller_class
SELECT request_id, sku,
       count(*) FILTER (days_before <= 0 AND bb_type = 'a') AS bb_curr_authorized,
       count(*) FILTER (days_before BETWEEN 1 AND 7 AND bb_type = 'a') AS bb_prev_authorized,
       count(*) FILTER (days_before <= 0) AS bb_curr_tot,
       count(*) FILTER (days_before BETWEEN 1 AND 7) AS bb_prev_tot
FROM top_products
LEFT JOIN (
    SELECT request_id, sku, bb_type, period_start - crawl_date AS days_before
    FROM seller_class
    JOIN report_requests USING (request_id)
) USING (request_id, sku)
GROUP BY ALL
