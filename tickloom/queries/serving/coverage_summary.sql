-- uses: candle_fact
SELECT max(price_date) AS data_through, count(DISTINCT coin_id) AS n_coins, count(*) AS n_candles FROM candle_fact
