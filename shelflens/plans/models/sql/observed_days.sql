-- What is known about each listing and day: stock, units sold and best rank.
-- uses: keyed_observations
SELECT client_id, channel_id, sku, crawl_date, bool_or(availability = 'unavailable') AS is_out,
       if(max(upd) < 0, 0, max(upd)) AS units, min(bsr_2) FILTER (bsr_2 > 0) AS best_rank
FROM keyed_observations
GROUP BY ALL
