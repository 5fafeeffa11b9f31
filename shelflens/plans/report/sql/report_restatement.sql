-- Current shares without and with the rows that were loaded after the request.
-- uses: market_rows
WITH current_rows AS (
    SELECT request_id, revenue, upd, m.brand = r.brand AS own, coalesce(loaded_at > requested_at, false) AS late
    FROM report_requests r
    LEFT JOIN market_rows m
      ON m.client_id = r.client_id AND m.channel_id = r.channel_id AND m.category = r.category
     AND as_of - crawl_date BETWEEN 0 AND 28 AND crawl_date >= period_start
), fractions AS (
    SELECT request_id, count(*) FILTER (late) AS late_rows,
           sum(revenue) FILTER (own AND NOT late) / nullif(sum(revenue) FILTER (NOT late), 0) AS first_ms_value,
           sum(upd) FILTER (own AND NOT late) / nullif(sum(upd) FILTER (NOT late), 0) AS first_ms_vol,
           sum(revenue) FILTER (own) / nullif(sum(revenue), 0) AS final_ms_value,
           sum(upd) FILTER (own) / nullif(sum(upd), 0) AS final_ms_vol
    FROM current_rows
    GROUP BY ALL
)
SELECT *, first_ms_value <> final_ms_value OR first_ms_vol <> final_ms_vol AS changed
FROM (
    SELECT request_id, late_rows, coalesce(100 * COLUMNS('.*_ms_.*'), 0)::DECIMAL(30, 11)::DECIMAL(15, 2) AS '\0'
    FROM fractions
)
