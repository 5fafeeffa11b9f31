-- All the prices that the price bands summarize.
-- uses: market_rows
SELECT client_id, channel_id, category, sub_category, list(price) AS prices
FROM market_rows
WHERE price > 0
GROUP BY ALL
