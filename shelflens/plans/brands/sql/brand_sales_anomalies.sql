-- Days more than five median absolute deviations from a brand's median units.
-- uses: market_rows
SELECT *, median(units::DOUBLE) OVER history AS median_units, mad(units::DOUBLE) OVER history AS mad
FROM (
    SELECT client_id, channel_id, category, brand, crawl_date, coalesce(sum(upd), 0)::BIGINT AS units
    FROM market_rows
    WHERE brand IS NOT NULL
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY client_id, channel_id, category, brand)
QUALIFY count(*) OVER history >= 14 AND mad > 0 AND abs(units - median_units) > 5 * mad
