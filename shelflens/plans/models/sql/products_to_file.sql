-- The rows of the sub-category attribution, each with the labels that its prediction may be.
WITH titled AS (
    SELECT client_id, channel_id, channel_sku_id AS sku, lower(category) AS category,
           nullif(trim(lower(sub_category), ' '), '') AS label
    FROM pfm_vcm_master
    WHERE COLUMNS(* EXCLUDE (country_code, sub_category)) IS NOT NULL
)
SELECT client_id, channel_id, sku, category, if(count(DISTINCT label) = 1, min(label), NULL) AS known_sub_category,
       (SELECT list(DISTINCT label) FROM titled o WHERE o.category = t.category AND o.sku <> t.sku AND label <> '')
           AS choices
FROM titled t
GROUP BY client_id, channel_id, sku, category
