-- uses: daily_candles
SELECT coin_id, price_date, high_usd, low_usd FROM daily_candles
