-- uses: stage_prices
-- Each staged point with its coin's point before it.
SELECT coin_id, price_at, price_usd, lag(price_at) OVER coin AS previous_at, lag(price_usd) OVER coin AS previous_usd
FROM stage_prices
WINDOW coin AS (PARTITION BY coin_id ORDER BY price_at)
