-- uses: coin_metrics
SELECT coin_id, price_date, daily_log_return FROM coin_metrics WHERE daily_log_return IS NOT NULL
