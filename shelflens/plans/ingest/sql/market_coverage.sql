-- Observations by the number of catalog and mapping rows that their listing has.
-- uses: keyed_observations
SELECT client_id, channel_id,
       CASE WHEN c = 0 THEN 'no_catalog' WHEN m = 0 THEN 'no_mapping' WHEN c * m = 1 THEN 'once' ELSE 'multiplied' END
           AS status,
       count(DISTINCT sku) AS listings, count(*) AS observations, sum(units)::BIGINT AS observed_units,
       sum(units * c * m)::BIGINT AS counted_units
FROM (
    SELECT client_id, channel_id, sku, coalesce(upd, 0) AS units,
           (SELECT count(p.category)
            FROM pfm_vcm_master p
            JOIN client_master k ON k.id = p.client_id AND lower(k.country) = lower(p.country_code)
            WHERE p.client_id = o.client_id AND p.channel_id = o.channel_id AND p.channel_sku_id = o.sku) AS c,
           (SELECT count(*)
            FROM client_level_brand_sku_mapping b
            WHERE b.client_id = o.client_id AND b.channel_id = o.channel_id AND b.channel_sku_id = o.sku) AS m
    FROM keyed_observations o
)
GROUP BY ALL
