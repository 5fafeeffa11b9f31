-- The other brands with the three greatest impression sums over the whole window.
-- uses: period_facts
SELECT request_id, brand, dense_rank() OVER (PARTITION BY request_id ORDER BY sum(overall_impressions) DESC) AS ranks
FROM period_facts
WHERE NOT own
GROUP BY request_id, brand
QUALIFY ranks <= 3
