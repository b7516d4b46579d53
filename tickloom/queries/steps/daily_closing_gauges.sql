-- uses: daily_candles
SELECT coin_id, price_date, volume_usd, market_cap_usd FROM daily_candles
