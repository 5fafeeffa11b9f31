-- How each market's weekly revenue is spread over the brands that have any.
-- uses: market_rows
SELECT client_id, channel_id, category, week_start, count(*) AS brands,
       first(brand ORDER BY share DESC, brand) AS leader,
       max(share)::DECIMAL(30, 11)::DECIMAL(15, 2) AS leader_share, sum(share * share) AS hhi
FROM (
    SELECT *, 100 * revenue / sum(revenue) OVER (PARTITION BY client_id, channel_id, category, week_start) AS share
    FROM (
        SELECT client_id, channel_id, category, date_trunc('week', crawl_date)::DATE AS week_start, brand,
               sum(revenue) AS revenue
        FROM market_rows
        WHERE brand IS NOT NULL
        GROUP BY ALL
    )
    WHERE revenue > 0
)
GROUP BY ALL
