-- The own rows of the peer lists as percentages of the lists' organic maxima.
-- uses: peer_impressions
SELECT request_id, sku, comp_sku, curr_max AS max_org_impr, prev_max AS max_prev_org_impr,
       coalesce(100 * p.curr_org_impr / nullif(curr_max, 0), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS curr_org_impr,
       coalesce(100 * p.prev_org_impr / nullif(prev_max, 0), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS prev_org_impr,
       coalesce(100 * p.curr_paid_impr / nullif(curr_max, 0), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS curr_paid_impr,
       coalesce(100 * p.prev_paid_impr / nullif(prev_max, 0), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS prev_paid_impr
FROM (
    SELECT *, max(curr_org_impr) OVER product AS curr_max, max(prev_org_impr) OVER product AS prev_max
    FROM peer_impressions
    WINDOW product AS (PARTITION BY request_id, sku)
) p
WHERE type = 'S'
