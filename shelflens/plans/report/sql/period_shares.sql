-- The own brand's percentage of each measure in each period that has rows.
-- DuckDB divides in doubles; the cast to eleven places lets exact halves be seen as such.
-- uses: period_facts
SELECT request_id, curr, measure,
       (100 * sum(amount) FILTER (own) / nullif(sum(amount), 0))::DECIMAL(30, 11)::DECIMAL(15, 2) AS share
FROM (SELECT * FROM period_facts WHERE curr OR prev)
UNPIVOT (amount FOR measure IN (revenue, unit_per_day, paid_impressions, organic_impressions))
GROUP BY ALL
