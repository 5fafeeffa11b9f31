-- The most frequent value of each field of a listing, after brands are replaced by their usual spelling.
-- uses: brand_spelling_variants, home_catalog
WITH RECURSIVE links AS (
    SELECT client_id, brand AS name, variant AS other FROM brand_spelling_variants
    UNION SELECT client_id, variant, brand FROM brand_spelling_variants
), families AS (
    SELECT client_id, name, name AS member FROM links
    UNION
    SELECT f.client_id, f.name, l.other FROM families f JOIN links l ON l.client_id = f.client_id AND l.name = member
), mapped AS (
    SELECT client_id, channel_id, channel_sku_id AS sku, trim(lower(brand), ' ') AS name
    FROM client_level_brand_sku_mapping
), spellings AS (
    SELECT f.client_id, f.name, member AS usual
    FROM families f JOIN mapped m ON m.client_id = f.client_id AND m.name = member
    GROUP BY f.client_id, f.name, member
    QUALIFY row_number() OVER (PARTITION BY f.client_id, f.name ORDER BY count(*) DESC, member) = 1
), ballots AS (
    SELECT client_id, channel_id, sku, unnest(['sku_title', 'category', 'sub_category']) AS field,
           unnest([sku_title, trim(lower(category), ' '), trim(lower(sub_category), ' ')]) AS value, false AS changed
    FROM home_catalog
    UNION ALL
    SELECT client_id, channel_id, sku, 'brand', coalesce(usual, name), usual <> name
    FROM mapped LEFT JOIN spellings USING (client_id, name)
), tallies AS (
    SELECT client_id, channel_id, sku, field, value, bool_or(changed) AS changed,
           row_number() OVER (PARTITION BY client_id, channel_id, sku, field ORDER BY count(*) DESC, value) AS place
    FROM ballots
    WHERE value <> ''
    GROUP BY client_id, channel_id, sku, field, value
)
SELECT client_id, channel_id, sku,
       min(value) FILTER (place = 1 AND field = 'sku_title') AS sku_title,
       min(value) FILTER (place = 1 AND field = 'category') AS category,
       min(value) FILTER (place = 1 AND field = 'sub_category') AS sub_category,
       min(value) FILTER (place = 1 AND field = 'brand') AS brand,
       coalesce(bool_or(changed), false) AS respelled, coalesce(max(place) > 1, false) AS conflict
FROM (SELECT DISTINCT client_id, channel_id, sku FROM home_catalog)
LEFT JOIN tallies USING (client_id, channel_id, sku)
GROUP BY ALL
