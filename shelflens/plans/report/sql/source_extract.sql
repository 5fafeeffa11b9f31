-- How many rows of each source table some request needs, per client, channel and day or month.
WITH wants AS (
    SELECT r.*, lower(k.country) AS country FROM report_requests r LEFT JOIN client_master k ON k.id = r.client_id
), needed (table_name, client_id, channel_id, period) AS (
    SELECT 'sku_analytics', t.client_id, t.channel_id, t.crawl_date
    FROM sku_analytics t SEMI JOIN wants w
      ON w.client_id = t.client_id AND w.channel_id = t.channel_id AND w.as_of - t.crawl_date BETWEEN 0 AND 28
    UNION ALL
    SELECT 'pfm_vcm_master', t.client_id, t.channel_id, NULL
    FROM pfm_vcm_master t SEMI JOIN wants w
      ON w.client_id = t.client_id AND w.channel_id = t.channel_id AND w.country = lower(t.country_code)
     AND w.category = lower(t.category)
    UNION ALL
    SELECT 'client_level_brand_sku_mapping', client_id, channel_id, NULL
    FROM client_level_brand_sku_mapping SEMI JOIN wants USING (client_id, channel_id)
    UNION ALL
    SELECT 'comp_sku_list_month_level', t.client_id, t.channel_id, make_date(t.year, t.month, 1)
    FROM comp_sku_list_month_level t SEMI JOIN wants w
      ON w.client_id = t.client_id AND w.channel_id = t.channel_id AND w.country = lower(t.country_code)
     AND year(w.period_start) = t.year AND month(w.period_start) = t.month
    UNION ALL
    SELECT 'preferred_sellers', client_id, NULL, NULL FROM preferred_sellers SEMI JOIN wants USING (client_id)
    UNION ALL
    SELECT 'client_master', id, NULL, NULL FROM client_master SEMI JOIN wants ON client_id = id
    UNION ALL
    SELECT 'channel_master', NULL, id, NULL FROM channel_master SEMI JOIN wants ON channel_id = id
    UNION ALL
    SELECT 'channel_country_domain_mapping', NULL, t.channel_id, NULL
    FROM channel_country_domain_mapping t SEMI JOIN wants w
      ON w.channel_id = t.channel_id AND w.country = lower(t.country_code)
)
SELECT *, count(*) AS row_count FROM needed GROUP BY ALL
