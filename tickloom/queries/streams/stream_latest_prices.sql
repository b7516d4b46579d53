-- uses: stage_prices
SELECT DISTINCT ON (coin_id) * FROM stage_prices ORDER BY price_at DESC
