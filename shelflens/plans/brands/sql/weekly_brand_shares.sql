-- Every brand's weekly percentages of its market, and its unit share of the week before.
-- uses: market_rows
WITH fractions AS (
    SELECT client_id, channel_id, category, week_start, brand, coalesce(sum(upd), 0)::BIGINT AS units,
           sum(revenue) / nullif(sum(sum(revenue)) OVER market, 0) AS ms_value,
           sum(upd) / nullif(sum(sum(upd)) OVER market, 0) AS ms_vol,
           sum(paid_impressions) / nullif(sum(sum(paid_impressions)) OVER market, 0) AS paid_sov,
           sum(organic_impressions) / nullif(sum(sum(organic_impressions)) OVER market, 0) AS org_sov
    FROM (SELECT *, date_trunc('week', crawl_date)::DATE AS week_start FROM market_rows)
    GROUP BY client_id, channel_id, category, week_start, brand
    WINDOW market AS (PARTITION BY client_id, channel_id, category, week_start)
), shares AS (
    SELECT client_id, channel_id, category, week_start, brand, units,
           coalesce(100 * COLUMNS('ms_.*|.*_sov'), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS '\0'
    FROM fractions
)
SELECT s.*, coalesce(b.ms_vol, 0) AS prev_ms_vol
FROM shares s
LEFT JOIN shares b
  ON b.client_id = s.client_id AND b.channel_id = s.channel_id AND b.category = s.category
 AND b.brand IS NOT DISTINCT FROM s.brand AND b.week_start = s.week_start - 7
