-- uses: candle_fact
SELECT * EXCLUDE (intraday_return, intraday_range_pct) FROM candle_fact
