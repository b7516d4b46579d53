-- uses: stage_prices
SELECT coin_id, price_at, price_usd, max(price_usd) OVER last_day AS high_24h_usd,
    min(price_usd) OVER last_day AS low_24h_usd,
    count(*) OVER last_day AS n_points_24h, price_usd / last_value(price_usd) OVER day_before - 1 AS change_24h
FROM stage_prices
WINDOW last_day AS (PARTITION BY coin_id ORDER BY epoch_ms(price_at) RANGE 86399999 PRECEDING),
    day_before AS (PARTITION BY coin_id ORDER BY epoch_ms(price_at)
        RANGE BETWEEN 172800000 PRECEDING AND 86400000 PRECEDING)
