-- Rows and units per day and outcome.
-- uses: observation_outcomes
SELECT crawl_date, outcome, count(*) AS row_count, coalesce(sum(upd), 0)::BIGINT AS units
FROM observation_outcomes
GROUP BY ALL
