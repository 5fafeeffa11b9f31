-- The winning row of each listing and day.
-- uses: keyed_observations
SELECT client_id, channel_id, sku, crawl_date, loaded_at, upd, price, revenue
FROM keyed_observations
QUALIFY row_number() OVER (
    PARTITION BY client_id, channel_id, sku, crawl_date
    ORDER BY loaded_at DESC NULLS LAST, upd DESC NULLS LAST, price DESC NULLS LAST, revenue DESC NULLS LAST
) = 1
