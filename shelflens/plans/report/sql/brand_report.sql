-- The whole report of every request, without the time at which it was generated.
-- uses: category_section, subcategory_section, product_scorecard
WITH first_section AS (
    SELECT request_id, '{' || concat_ws(',', *COLUMNS(* EXCLUDE (request_id))) || '}' AS section_1
    FROM (
        SELECT request_id,
               '"' || alias(COLUMNS(* EXCLUDE (request_id))) || '":'
                   || coalesce(COLUMNS(* EXCLUDE (request_id)), 'null')
        FROM category_section
    )
), second_section AS (
    SELECT request_id, '{' || concat_ws(',', *COLUMNS(* EXCLUDE (request_id))) || '}' AS section_2
    FROM (
        SELECT request_id,
               '"' || alias(COLUMNS(* EXCLUDE (request_id))) || '":'
                   || coalesce(COLUMNS(* EXCLUDE (request_id)), 'null')
        FROM subcategory_section
    )
), products AS (
    SELECT request_id,
           to_json(list(e ORDER BY curr_bsr, e))
               .regexp_replace('\{"request_id":-?\d+,', '{', 'g')
               .regexp_replace('("(?:curr|prev)_\w+":-?\d+\.\d)([,}])', '\10\2', 'g') AS cards
    FROM product_scorecard e
    GROUP BY request_id
)
SELECT request_id, client_id, as_of AS data_start_date, period_start AS data_end_date, section_1, section_2,
       '{"top_products":' || coalesce(cards, 'null') || '}' AS section_3,
       (SELECT to_json(list(c ORDER BY name))::VARCHAR FROM channel_master c WHERE id = channel_id) AS channel_details
FROM report_requests
JOIN first_section USING (request_id)
JOIN second_section USING (request_id)
LEFT JOIN products USING (request_id)
