-- uses: complete_days
-- Every metric is a function of the list of the coin's closes so far.
WITH histories AS (
    SELECT *, list(close_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS closes FROM complete_days
), changes AS (
    SELECT *, list_transform(range(2, len(closes) + 1), lambda i: ln(closes[i] / closes[i - 1])) AS logs FROM histories
)
SELECT coin_id, price_date, close_usd, volume_usd, market_cap_usd,
    closes[-1] / closes[-2] - 1 AS daily_return, logs[-1] AS daily_log_return,
    list_avg(closes[-7:]) AS ma_7d, list_avg(closes[-30:]) AS ma_30d,
    sqrt(365 * list_var_samp(logs[-7:])) AS volatility_7d_ann,
    sqrt(365 * list_var_samp(logs[-30:])) AS volatility_30d_ann,
    closes[-1] / list_max(closes) - 1 AS drawdown_from_peak
FROM changes
