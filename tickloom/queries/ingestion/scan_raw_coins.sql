SELECT coin_id, symbol, name, market_cap_rank, circulating_supply, total_supply, ath, ath_date, _loaded_at
FROM raw_coins
