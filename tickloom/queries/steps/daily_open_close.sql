-- uses: daily_candles
SELECT coin_id, price_date, open_usd, close_usd FROM daily_candles
