-- uses: coin_metrics
SELECT coin_id, min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS n_days,
    last(close_usd ORDER BY price_date) / first(close_usd ORDER BY price_date) - 1 AS total_return,
    sqrt(365 * var_samp(daily_log_return)) AS volatility_ann,
    CASE WHEN total_return = 0 THEN 0 ELSE 365 * avg(daily_log_return) END / nullif(volatility_ann, 0) AS sharpe_ann,
    min(drawdown_from_peak) AS max_drawdown, max(daily_return) AS best_return, min(daily_return) AS worst_return
FROM coin_metrics
GROUP BY coin_id
