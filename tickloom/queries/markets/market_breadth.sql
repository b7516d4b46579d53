-- uses: coin_metrics
SELECT price_date, count(*) AS n_coins, count(*) FILTER (daily_return > 0) AS n_up,
    count(*) FILTER (daily_return < 0) AS n_down,
    count(*) FILTER (close_usd = peak_usd) AS n_at_peak, median(daily_return) AS median_return,
    stddev_samp(daily_return) AS dispersion
FROM (SELECT *, max(close_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS peak_usd FROM coin_metrics)
GROUP BY price_date
