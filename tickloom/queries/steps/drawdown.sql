-- uses: coin_metrics
SELECT coin_id, price_date, close_usd, drawdown_from_peak FROM coin_metrics
