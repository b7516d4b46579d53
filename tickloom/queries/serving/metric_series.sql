-- uses: coin_metrics
SELECT coin_id, price_date, ma_7d, ma_30d, volatility_7d_ann, volatility_30d_ann, drawdown_from_peak FROM coin_metrics
