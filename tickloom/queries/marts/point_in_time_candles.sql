-- uses: candle_fact, timely_fact = candle_fact with timely_prices as raw_prices
SELECT t.*, f.close_usd AS final_close_usd FROM timely_fact t JOIN candle_fact f USING (coin_id, price_date)
