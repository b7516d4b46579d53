-- uses: coin_metrics
SELECT coin_id, price_date, close_usd, ma_7d, ma_30d FROM coin_metrics
