-- A request for every brand that was observed in the window of the weekly run.
-- uses: market_rows
SELECT row_number() OVER (ORDER BY client_id, channel_id, category, brand) AS request_id, *
FROM (
    SELECT DISTINCT client_id, channel_id, category, brand,
           DATE '2025-02-02' AS as_of, DATE '2025-01-27' AS period_start
    FROM market_rows
    WHERE brand IS NOT NULL AND as_of - crawl_date BETWEEN 0 AND 28
)
