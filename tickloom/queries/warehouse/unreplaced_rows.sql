-- uses: earlier_fact, lookback_slice
SELECT * FROM earlier_fact ANTI JOIN lookback_slice USING (coin_id, price_date)
