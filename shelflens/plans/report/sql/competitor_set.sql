-- The peer-list rows of each request's client, channel, country and starting month.
SELECT r.request_id, p.client_id, p.channel_id, p.asin, p.prod_target, p.type
FROM report_requests r
JOIN comp_sku_list_month_level p USING (client_id, channel_id)
JOIN client_master k ON k.id = p.client_id AND lower(k.country) = lower(p.country_code)
WHERE p.year = year(r.period_start) AND p.month = month(r.period_start)
