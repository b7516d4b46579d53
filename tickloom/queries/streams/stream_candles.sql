-- uses: candle_fact
SELECT * FROM candle_fact
