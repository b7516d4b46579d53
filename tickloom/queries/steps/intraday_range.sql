-- uses: candle_fact
SELECT * EXCLUDE (is_complete_day, intraday_return) FROM candle_fact
