-- The ordinary report over the loaded rows alone, with the rows of each outcome in its window.
-- uses: observation_outcomes, loaded_observations AS sku_analytics, brand_report
SELECT request_id, loaded_rows, quarantined_rows, section_1, section_2, section_3, channel_details
FROM (
    SELECT r.request_id, count(*) FILTER (outcome = 'loaded') AS loaded_rows,
           count(*) FILTER (outcome <> 'loaded') AS quarantined_rows
    FROM report_requests r
    LEFT JOIN observation_outcomes o
      ON o.client_id = r.client_id AND o.channel_id = r.channel_id AND o.crawl_date BETWEEN r.as_of - 28 AND r.as_of
    GROUP BY ALL
)
JOIN brand_report USING (request_id)
