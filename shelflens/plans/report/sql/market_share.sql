-- Revenue and unit shares of every request.
-- uses: period_shares
SELECT request_id,
       coalesce(max(share) FILTER (measure = 'revenue' AND curr), 0) AS curr_ms_value,
       coalesce(max(share) FILTER (measure = 'revenue' AND NOT curr), 0) AS prev_ms_value,
       coalesce(max(share) FILTER (measure = 'unit_per_day' AND curr), 0) AS curr_ms_vol,
       coalesce(max(share) FILTER (measure = 'unit_per_day' AND NOT curr), 0) AS prev_ms_vol
FROM report_requests
LEFT JOIN period_shares USING (request_id)
GROUP BY ALL
