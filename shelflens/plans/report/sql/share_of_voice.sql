-- Paid and organic impression shares of every request.
-- uses: period_shares
SELECT request_id,
       coalesce(max(share) FILTER (measure = 'paid_impressions' AND curr), 0) AS curr_paid_sov,
       coalesce(max(share) FILTER (measure = 'organic_impressions' AND curr), 0) AS curr_org_sov,
       coalesce(max(share) FILTER (measure = 'paid_impressions' AND NOT curr), 0) AS prev_paid_sov,
       coalesce(max(share) FILTER (measure = 'organic_impressions' AND NOT curr), 0) AS prev_org_sov
FROM report_requests
LEFT JOIN period_shares USING (request_id)
GROUP BY ALL
