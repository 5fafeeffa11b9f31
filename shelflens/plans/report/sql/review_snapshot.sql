-- The greatest rating count on exactly the last day of each period.
-- uses: period_facts
SELECT request_id, sku, max(rating_count) FILTER (crawl_date = as_of) AS latest_review,
       max(rating_count) FILTER (crawl_date + 1 = period_start) AS prev_review
FROM period_facts
GROUP BY ALL
