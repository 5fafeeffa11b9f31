-- The days that each listing was seen, missed, crawled again or loaded late.
-- uses: keyed_observations
SELECT client_id, channel_id, sku, min(crawl_date) AS first_date, max(crawl_date) AS last_date, count(*) AS days_seen,
       last_date - first_date + 1 - days_seen AS days_missing,
       coalesce(max(next_date - crawl_date - 1), 0) AS longest_gap, (sum(crawls) - days_seen)::BIGINT AS extra_rows,
       count(*) FILTER (first_load >= crawl_date + 2) AS late_days
FROM (
    SELECT client_id, channel_id, sku, crawl_date, count(*) AS crawls, min(loaded_at) AS first_load,
           lead(crawl_date) OVER (PARTITION BY client_id, channel_id, sku ORDER BY crawl_date) AS next_date
    FROM keyed_observations
    GROUP BY client_id, channel_id, sku, crawl_date
)
GROUP BY client_id, channel_id, sku
