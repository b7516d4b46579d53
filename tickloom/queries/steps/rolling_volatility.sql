-- uses: coin_metrics
SELECT coin_id, price_date, close_usd, daily_log_return, volatility_7d_ann, volatility_30d_ann FROM coin_metrics
