-- The brand-wide weighted scores of every request.
-- uses: weighted_scores
SELECT request_id, coalesce(COLUMNS('^(curr|prev)_.*'), 0) AS '\0'
FROM report_requests
LEFT JOIN (FROM weighted_scores WHERE whole_brand) USING (request_id)
