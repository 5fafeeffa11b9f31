-- The current buy-box winners of the own brand that the client has not authorized.
-- uses: period_facts, authorized_sellers
SELECT request_id, seller, count(*) AS wins, count(DISTINCT sku) AS skus, sum(f.revenue)::DECIMAL(28, 2) AS revenue,
       dense_rank() OVER (PARTITION BY request_id ORDER BY sum(f.revenue) DESC) AS seller_rank
FROM (SELECT *, trim(lower(buybox), ' ') AS seller FROM period_facts WHERE own AND curr AND buybox IS NOT NULL) f
ANTI JOIN authorized_sellers USING (client_id, seller)
GROUP BY request_id, seller
