-- Each listing's latest row, once all observations have arrived.
-- uses: keyed_observations
SELECT client_id, channel_id, sku, min(crawl_date) OVER listing AS first_date, crawl_date AS last_date,
       count(*) OVER listing AS observations, price, availability, buybox
FROM keyed_observations
WINDOW listing AS (PARTITION BY client_id, channel_id, sku)
QUALIFY row_number() OVER (
    listing
    ORDER BY crawl_date DESC, loaded_at DESC NULLS LAST, price DESC NULLS LAST, availability DESC NULLS LAST,
             buybox DESC NULLS LAST
) = 1
