-- uses: complete_days
SELECT coin_id, price_date, open_usd, high_usd, low_usd, close_usd FROM complete_days
