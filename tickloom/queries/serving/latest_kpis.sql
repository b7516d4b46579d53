-- uses: coin_metrics
SELECT DISTINCT ON (coin_id) coin_id, price_date, close_usd, daily_return, volatility_30d_ann, drawdown_from_peak,
    volume_usd
FROM coin_metrics
ORDER BY price_date DESC
