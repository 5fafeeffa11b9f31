-- The second section as JSON arrays. DuckDB prints 12.50 as 12.5, so the last zero is put back.
-- uses: subcategory_waterfall, top_subcategories, subcategory_daily, subcategory_leaders, subcategory_quality
SELECT request_id,
       to_json(COLUMNS(* EXCLUDE (request_id)))
           .regexp_replace('\{"request_id":-?\d+,', '{', 'g')
           .regexp_replace('(\w":-?\d+\.\d)([,}])', '\10\2', 'g') AS '\0'
FROM (
    SELECT request_id,
        (SELECT list(e ORDER BY sub_category) FROM subcategory_waterfall e WHERE e.request_id = r.request_id)
            AS subcat_waterfall_data,
        (SELECT list({name: sub_category, curr_market_share_by_volume: curr_ms_share,
                      prev_market_share_by_volume: prev_ms_share} ORDER BY curr_vol DESC, sub_category)
         FROM top_subcategories e WHERE e.request_id = r.request_id) AS section2_subcat_firstbox,
        (SELECT list(e ORDER BY sub_category, crawl_date) FROM subcategory_daily e WHERE e.request_id = r.request_id)
            AS section2_subcat_firstbox_datechart,
        (SELECT list({sub_category: sub_category, brand: brand, brand_percent: sub_cat_brand_percent}
                     ORDER BY sub_category, brand_rank, brand)
         FROM subcategory_leaders e WHERE e.request_id = r.request_id) AS sec2_brand_wise_rank,
        (SELECT list(e ORDER BY sub_category) FROM subcategory_quality e WHERE e.request_id = r.request_id)
            AS dq_sub_cat
    FROM report_requests r
)
