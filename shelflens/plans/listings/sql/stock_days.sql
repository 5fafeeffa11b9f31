-- The days on which a listing's availability is known.
-- uses: keyed_observations
SELECT client_id, channel_id, sku, crawl_date, bool_or(availability = 'unavailable') AS is_out, max(upd) AS units
FROM keyed_observations
GROUP BY ALL
HAVING is_out IS NOT NULL
