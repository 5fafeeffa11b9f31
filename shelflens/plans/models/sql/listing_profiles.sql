-- The rows of the listing segments, without the segment itself.
-- uses: keyed_observations
SELECT *
FROM (SELECT client_id, channel_id, sku, avg(COLUMNS('.*_score')) AS '\0' FROM keyed_observations GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
