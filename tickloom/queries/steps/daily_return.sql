-- uses: coin_metrics
SELECT coin_id, price_date, close_usd, daily_return FROM coin_metrics
