-- The last known rating counts of the own brand's SKUs at the end of each period.
-- uses: period_facts, keyed_observations
WITH counts AS (
    SELECT client_id, channel_id, sku, crawl_date, max(rating_count) AS ratings
    FROM keyed_observations
    WHERE rating_count IS NOT NULL
    GROUP BY ALL
)
SELECT request_id, p.sku, l.crawl_date AS latest_date, e.crawl_date AS prev_date, l.ratings AS latest_review,
       e.ratings AS prev_review, l.ratings - e.ratings AS new_ratings
FROM (SELECT DISTINCT request_id, client_id, channel_id, sku, as_of, period_start FROM period_facts WHERE own) p
ASOF LEFT JOIN counts l
  ON l.client_id = p.client_id AND l.channel_id = p.channel_id AND l.sku = p.sku AND p.as_of >= l.crawl_date
ASOF LEFT JOIN counts e
  ON e.client_id = p.client_id AND e.channel_id = p.channel_id AND e.sku = p.sku AND p.period_start > e.crawl_date
