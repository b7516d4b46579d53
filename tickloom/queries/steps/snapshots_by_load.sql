-- uses: stage_coins
-- The winning snapshot of each coin and stamp.
SELECT DISTINCT ON (coin_id, loaded_at) *
FROM stage_coins
ORDER BY symbol DESC NULLS LAST, coin_name DESC NULLS LAST, market_cap_rank DESC NULLS LAST,
    circulating_supply DESC NULLS LAST, total_supply DESC NULLS LAST, ath_usd DESC NULLS LAST, ath_at DESC NULLS LAST
