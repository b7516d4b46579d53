-- uses: week_old_fact = candle_fact with earlier_prices as raw_prices
SELECT * FROM week_old_fact
