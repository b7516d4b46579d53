-- uses: valid_prices
SELECT DISTINCT ON (coin_id, price_at) *
FROM valid_prices
ORDER BY loaded_at DESC NULLS LAST, price_usd DESC, market_cap_usd DESC NULLS LAST, volume_24h_usd DESC NULLS LAST
