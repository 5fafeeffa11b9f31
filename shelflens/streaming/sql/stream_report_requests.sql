-- The headline shares of every request, once all requests have arrived.
-- uses: market_share, share_of_voice
SELECT *
FROM market_share
JOIN share_of_voice USING (request_id)
