-- Every brand's weekly scores, its SKUs weighted by organic impressions.
-- uses: market_rows
SELECT client_id, channel_id, category, week_start, brand, sum(organic)::BIGINT AS weight,
       coalesce(sum(COLUMNS('.*_score') * organic) / nullif(sum(organic), 0), 0)::DECIMAL(30, 11)::DECIMAL(15, 2)
           AS '\0'
FROM (
    SELECT client_id, channel_id, category, date_trunc('week', crawl_date)::DATE AS week_start,
           brand, sku, sub_category,
           coalesce(sum(organic_impressions), 0) AS organic, coalesce(avg(COLUMNS('.*_score')), 0) AS '\0'
    FROM market_rows
    GROUP BY ALL
)
GROUP BY ALL
