-- uses: candle_fact
SELECT * FROM candle_fact WHERE is_complete_day
