-- For each brand, all other brands of its market and month, ranked by units.
-- uses: market_rows
WITH months AS (
    SELECT client_id, channel_id, category, date_trunc('month', crawl_date)::DATE AS month_start, brand,
           coalesce(sum(upd), 0)::BIGINT AS units
    FROM market_rows
    GROUP BY ALL
)
SELECT client_id, channel_id, category, month_start, own.brand, other.brand AS rival,
       dense_rank() OVER strongest AS ranks, own.units AS brand_units, other.units AS rival_units
FROM months own
JOIN months other USING (client_id, channel_id, category, month_start)
WHERE own.brand <> other.brand
WINDOW strongest AS (PARTITION BY client_id, channel_id, category, month_start, own.brand ORDER BY other.units DESC)
QUALIFY ranks <= 3
