-- The sellers with at least a hundredth of a channel's buy-box wins.
SELECT *, (sum(wins) OVER (PARTITION BY channel_id))::BIGINT AS channel_wins
FROM (
    SELECT channel_id, trim(lower(buybox), ' ') AS seller, count(*) AS wins
    FROM sku_analytics
    WHERE channel_id IS NOT NULL AND buybox IS NOT NULL
    GROUP BY ALL
)
QUALIFY wins * 100 >= channel_wins
