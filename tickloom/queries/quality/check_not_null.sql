-- uses: raw_price_values
SELECT * EXCLUDE (value) FROM raw_price_values WHERE value IS NULL
