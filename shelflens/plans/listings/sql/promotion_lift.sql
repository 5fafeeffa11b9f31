-- Price periods at least a tenth below the one before and below the one after, with their mean units.
-- uses: price_history, keyed_observations
WITH days AS (
    SELECT client_id, channel_id, sku, crawl_date, max(upd) AS units
    FROM keyed_observations
    WHERE price > 0
    GROUP BY ALL
), periods AS (
    SELECT p.*, avg(units) AS mean
    FROM price_history p
    JOIN days USING (client_id, channel_id, sku)
    WHERE crawl_date BETWEEN valid_from AND coalesce(valid_to, crawl_date)
    GROUP BY ALL
)
SELECT client_id, channel_id, sku, valid_from, valid_to, price, previous_price, -change_percent AS discount_percent,
       mean::DECIMAL(30, 10)::DECIMAL(15, 2) AS daily_units,
       (lag(mean) OVER history)::DECIMAL(30, 10)::DECIMAL(15, 2) AS previous_daily_units,
       (100 * (mean / nullif(lag(mean) OVER history, 0) - 1))::DECIMAL(30, 10)::DECIMAL(15, 2) AS lift_percent
FROM periods
WINDOW history AS (PARTITION BY client_id, channel_id, sku ORDER BY valid_from)
QUALIFY price <= 0.9 * previous_price AND lead(price) OVER history > price
