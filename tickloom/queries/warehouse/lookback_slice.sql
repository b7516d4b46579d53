-- uses: candle_fact, earlier_fact
SELECT * FROM candle_fact WHERE coalesce(price_date >= (SELECT max(price_date) - 3 FROM earlier_fact), true)
