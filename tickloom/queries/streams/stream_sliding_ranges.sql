-- uses: stage_prices
SELECT coin_id, epoch_ms((epoch_ms(price_at) // 21600000 - back) * 21600000) AS window_start,
    max(price_usd) AS high_usd, min(price_usd) AS low_usd, avg(price_usd) AS mean_usd, count(*) AS n_points
FROM stage_prices, range(4) AS steps(back)
GROUP BY ALL
