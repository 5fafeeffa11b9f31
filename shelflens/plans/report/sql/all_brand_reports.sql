-- The ordinary report, with the weekly requests standing in for the stored ones.
-- uses: weekly_requests AS report_requests, brand_report
SELECT r.client_id, r.channel_id, r.category, r.brand, section_1, section_2, section_3, channel_details
FROM report_requests r
JOIN brand_report USING (request_id)
