-- All pairs of a client's names, kept if removing one character from one or both makes them equal.
WITH names AS (
    SELECT client_id, trim(lower(brand), ' ') AS name, count(*) AS mapping_rows
    FROM client_level_brand_sku_mapping
    WHERE length(name) >= 4
    GROUP BY ALL
)
SELECT client_id, a.name AS brand, b.name AS variant, a.mapping_rows AS brand_rows, b.mapping_rows AS variant_rows
FROM names a
JOIN names b USING (client_id)
WHERE (-a.mapping_rows, a.name) < (-b.mapping_rows, b.name)
  AND list_bool_or([
      left(a.name, i) = left(b.name, i)
      AND (substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
           OR substr(a.name, i + 1) = substr(b.name, i + 2))
      FOR i IN range(length(a.name) + 1)
  ])
