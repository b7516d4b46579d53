-- uses: stage_coins
SELECT coin_id, loaded_at, circulating_supply, total_supply FROM stage_coins WHERE circulating_supply > total_supply
