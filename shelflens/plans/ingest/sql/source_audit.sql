-- Null keys and repeats of each source table, with every key and row written out as text.
WITH source_rows (table_name, key, content) AS (
    SELECT 'sku_analytics', [client_id::TEXT, channel_id::TEXT, sku, crawl_date::TEXT], to_json(t)
    FROM sku_analytics t
    UNION ALL
    SELECT 'pfm_vcm_master', [client_id::TEXT, channel_id::TEXT, lower(country_code), channel_sku_id], to_json(t)
    FROM pfm_vcm_master t
    UNION ALL
    SELECT 'client_level_brand_sku_mapping', [client_id::TEXT, channel_id::TEXT, channel_sku_id], to_json(t)
    FROM client_level_brand_sku_mapping t
    UNION ALL
    SELECT 'comp_sku_list_month_level',
           [client_id::TEXT, channel_id::TEXT, lower(country_code), year::TEXT, month::TEXT, asin, prod_target],
           to_json(t)
    FROM comp_sku_list_month_level t
    UNION ALL
    SELECT 'channel_country_domain_mapping', [channel_id::TEXT, lower(country_code)], to_json(t)
    FROM channel_country_domain_mapping t
    UNION ALL
    SELECT 'preferred_sellers', [client_id::TEXT, seller_details], to_json(t) FROM preferred_sellers t
    UNION ALL
    SELECT 'client_master', [id::TEXT], to_json(t) FROM client_master t
    UNION ALL
    SELECT 'channel_master', [id::TEXT], to_json(t) FROM channel_master t
)
SELECT table_name, count(content) AS row_count, count(*) FILTER (NOT complete) AS null_key_rows,
       count(DISTINCT key) FILTER (complete AND key_rows > 1) AS repeated_keys,
       count(*) FILTER (complete) - count(DISTINCT key) FILTER (complete) AS surplus_rows,
       count(content) - count(DISTINCT content) AS exact_repeats
FROM unnest([
    'sku_analytics', 'pfm_vcm_master', 'client_level_brand_sku_mapping', 'comp_sku_list_month_level',
    'channel_country_domain_mapping', 'preferred_sellers', 'client_master', 'channel_master'
]) names (table_name)
LEFT JOIN (
    SELECT *, list_count(key) = len(key) AS complete, count(*) OVER (PARTITION BY table_name, key) AS key_rows
    FROM source_rows
) USING (table_name)
GROUP BY ALL
