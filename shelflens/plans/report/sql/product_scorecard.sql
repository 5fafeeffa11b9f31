-- The top products with all their figures.
-- uses: top_products, price_and_rating, out_of_stock_rate, review_snapshot, visibility_index, buybox_counts
SELECT DISTINCT * EXCLUDE (brand, comp_sku, max_org_impr, max_prev_org_impr)
FROM top_products
JOIN price_and_rating USING (request_id, sku)
JOIN out_of_stock_rate USING (request_id, sku)
JOIN review_snapshot USING (request_id, sku)
LEFT JOIN visibility_index USING (request_id, sku)
JOIN buybox_counts USING (request_id, sku)
