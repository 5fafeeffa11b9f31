-- The own brand's first five pairs of a product and an address.
-- uses: sku_sales_rank
SELECT request_id, p.sku_title, p.brand, p.sku, p.curr_bsr, p.prev_bsr,
       coalesce(d.url_format, '') || p.sku || '/' AS sku_url
FROM sku_sales_rank p
JOIN report_requests r USING (request_id, brand)
JOIN client_master k ON k.id = r.client_id
LEFT JOIN channel_country_domain_mapping d ON d.channel_id = r.channel_id AND lower(d.country_code) = lower(k.country)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY p.curr_bsr, sku_url) <= 5
