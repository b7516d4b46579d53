-- uses: stage_prices
SELECT coin_id, grain, date_trunc(grain, price_at)::TIMESTAMP AS period_start,
    first(price_usd ORDER BY price_at) AS open_usd, max(price_usd) AS high_usd,
    min(price_usd) AS low_usd, last(price_usd ORDER BY price_at) AS close_usd,
    any_value(volume_24h_usd ORDER BY price_at DESC) AS volume_24h_usd,
    any_value(market_cap_usd ORDER BY price_at DESC) AS market_cap_usd, count(*) AS n_points
FROM stage_prices, (VALUES ('hour'), ('week'), ('month')) AS grains(grain)
GROUP BY ALL
