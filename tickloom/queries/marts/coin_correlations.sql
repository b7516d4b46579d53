-- uses: min_observations
SELECT base_coin_id, quote_coin_id, price_date, corr_30d, n_obs FROM min_observations
