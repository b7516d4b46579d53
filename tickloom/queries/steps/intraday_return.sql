-- uses: candle_fact
SELECT * EXCLUDE (is_complete_day, intraday_range_pct) FROM candle_fact
