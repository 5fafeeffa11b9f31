-- The first section as JSON arrays. DuckDB prints 12.50 as 12.5, so the last zero is put back.
-- uses: market_share, share_of_voice, top_rivals_by_units, top_rivals_by_impressions
-- uses: units_trend, impressions_trend, brand_waterfall, brand_quality
SELECT request_id,
       to_json(COLUMNS(* EXCLUDE (request_id)))
           .regexp_replace('\{"request_id":-?\d+,', '{', 'g')
           .regexp_replace('(\w":-?\d+\.\d)([,}])', '\10\2', 'g') AS '\0'
FROM (
    SELECT request_id,
        (SELECT list(e) FROM market_share e WHERE e.request_id = r.request_id) AS sec1_ms_discreet_values,
        (SELECT list(e) FROM share_of_voice e WHERE e.request_id = r.request_id) AS sec1_sov_discreet_values,
        (SELECT list(e ORDER BY ranks, brand) FROM top_rivals_by_units e WHERE e.request_id = r.request_id)
            AS sec1_ms_top_brand_ranks,
        (SELECT list(e ORDER BY crawl_date, brand) FROM units_trend e WHERE e.request_id = r.request_id)
            AS sec1_ms_date_wise_brands,
        (SELECT list(e ORDER BY ranks, brand) FROM top_rivals_by_impressions e WHERE e.request_id = r.request_id)
            AS sec1_sov_top_brand_ranks,
        (SELECT list(e ORDER BY crawl_date, brand) FROM impressions_trend e WHERE e.request_id = r.request_id)
            AS sec1_sov_date_wise_brands,
        (SELECT list(e ORDER BY brand) FROM brand_waterfall e WHERE e.request_id = r.request_id)
            AS category_waterfall_data,
        (SELECT list(e) FROM brand_quality e WHERE e.request_id = r.request_id) AS section3_cte_dq_data
    FROM report_requests r
)
