-- The findings about each request, with the days of the window counted one by one.
SELECT request_id,
       list_count([client_id::TEXT, channel_id::TEXT, category, brand, as_of::TEXT, period_start::TEXT]) < 6
           AS missing_argument,
       client_id IS NOT NULL AND NOT EXISTS (FROM client_master WHERE id = client_id) AS unknown_client,
       channel_id IS NOT NULL AND NOT EXISTS (FROM channel_master WHERE id = channel_id) AS unknown_channel,
       category IS DISTINCT FROM lower(category) OR brand IS DISTINCT FROM trim(lower(brand), ' ') AS unmatchable_text,
       (SELECT count(*) FROM range(29) t(age) WHERE age <= as_of - period_start)::INTEGER AS current_days,
       (SELECT count(*) FROM range(29) t(age) WHERE age - (as_of - period_start) BETWEEN 1 AND 7)::INTEGER
           AS previous_days,
       nullif(min(request_id) OVER same_arguments, request_id) AS repeat_of
FROM report_requests
WINDOW same_arguments AS (PARTITION BY client_id, channel_id, category, brand, as_of, period_start)
