-- The cleaned top-level keys of each client's well-formed seller objects.
SELECT client_id, seller, count(*) AS source_rows
FROM (
    SELECT client_id, unnest(list_distinct([trim(lower(name), ' ') FOR name IN json_keys(details)])) AS seller
    FROM (
        SELECT client_id, CASE WHEN json_valid(seller_details) THEN seller_details END AS details
        FROM preferred_sellers
        WHERE client_id IS NOT NULL
    )
)
GROUP BY ALL
