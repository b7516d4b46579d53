-- uses: raw_price_values
SELECT * EXCLUDE (value), value AS bad_value FROM raw_price_values WHERE value <= 0
